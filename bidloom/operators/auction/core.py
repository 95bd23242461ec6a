"""Core auction logic: match offers by size, apply the rule stages in order and select the highest bid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from bidloom import outcomes
from bidloom.operators.auction.rules import STANDARD_STAGES, ListRule, Rule, Stage
from bidloom.operators.auction.shelves import (
    OfferIndex,
    PageAggregate,
    count,
    render_offer_template,
    referenced_offer_columns,
    look_up_positions,
    top_bid,
)
from bidloom.plans.sizing import repartition_if_small

DEFAULT_SEED = 42
SIZE_COLUMNS = ("width", "height")
OFFER_COLUMNS = (
    "creative_id",
    "campaign_id",
    "advertiser_domain",
    "category",
    "bid_price",
    "frequency_cap",
)

_WINNER_COLUMNS = ("campaign_id", "creative_id", "category")


def seeded_tie_breaker(seed: int = DEFAULT_SEED, per: str = "record_id") -> str:
    """Return a SQL template for a uniform, deterministic tie-breaker: the MD5 of ``seed|per|creative_id``."""
    return f"md5(concat_ws('|', '{seed:d}', string({per}), {{creative_id}}))"


class Auction:
    """Runs auctions against an indexed inventory, reusable across batches of slots.

    Slots come from ``extract_first_slots``, are enriched with the user's ``capped_campaigns`` and
    ``recent_categories``, and are identified by ``record_id``. ``draw`` is a tie-breaker expression in
    rule template syntax; among equal bids, the greatest value wins. ``keys`` are the join keys between
    slots and offers, and ``carry`` lists extra offer columns to keep. If ``spread`` is false, slots are
    not repartitioned before screening.
    """

    def __init__(
        self,
        offers: DataFrame,
        stages: Sequence[Stage] = STANDARD_STAGES,
        draw: str = seeded_tie_breaker(),
        keys: Sequence[str] = SIZE_COLUMNS,
        carry: Sequence[str] = (),
        spread: bool = True,
    ) -> None:
        names = [stage.name for stage in stages]
        if len(set(names)) < len(names) or not all(
            name.isidentifier() for name in names
        ):
            raise ValueError(f"stage names must be distinct identifiers, not {names}")
        self.stages = tuple(stages)
        self.steps = ["initial", *(stage.survivors for stage in stages)]
        self.draw = draw
        self._spread = spread

        rules = [rule for stage in stages for rule in stage.rules]
        # Maps each list rule to the column holding the offer positions it excludes.
        self._listed = {
            rule: f"listed_{i}"
            for i, rule in enumerate(rules)
            if isinstance(rule, ListRule)
        }
        templates = [draw, *(rule.drops for rule in rules if isinstance(rule, Rule))]
        columns = [
            *OFFER_COLUMNS,
            *carry,
            *(
                name
                for template in templates
                for name in referenced_offer_columns(template)
            ),
        ]
        derived_columns = {
            rule.attribute: F.expr(rule.derived_as)
            for rule in self._listed
            if rule.derived_as
        }
        self.shelves = OfferIndex(
            offers.withColumns(derived_columns),
            keys,
            columns,
            [rule.attribute for rule in self._listed],
        )

    @property
    def top_bid(self) -> PageAggregate:
        """The aggregate for the highest bid that passes all stages."""
        return top_bid(self.steps[-1])

    def screen(self, slots: DataFrame) -> DataFrame:
        """Apply the rule stages and return one row per slot and offer page.

        Each row has the offers, the positions remaining after each step, and the page's top bidders (``leaders``).
        """
        return self.screen_in_place(
            repartition_if_small(slots, "record_id") if self._spread else slots
        )

    def screen_in_place(self, slots: DataFrame) -> DataFrame:
        """Like ``screen``, for slots that the caller has already partitioned."""
        exclusion_exprs = [
            f"{look_up_positions(rule.attribute, rule.listed)} AS {name}"
            for rule, name in self._listed.items()
        ]
        pages = self.shelves.attach(slots).selectExpr("*", *exclusion_exprs)
        for stage, input_positions in zip(self.stages, self.steps):
            pages = pages.selectExpr(
                "*", f"{self._survivors(stage, input_positions)} AS {stage.survivors}"
            )
        leaders_expr = (
            f"filter({self.steps[-1]}, at -> offer_bid_price[at] = page_bid) AS leaders"
        )
        return pages.selectExpr("*", f"{self.top_bid.on_page} AS page_bid").selectExpr(
            "*", leaders_expr
        )

    def summarize(self, slots: DataFrame, **aggregates: PageAggregate) -> DataFrame:
        """Return one row per slot with its original columns and the given aggregates over its screened pages."""
        return self.shelves.per_slot(self.screen(slots), slots.columns, **aggregates)

    def screen_with(self, slots: DataFrame, **aggregates: PageAggregate) -> DataFrame:
        """Like ``screen``, with slot-level aggregates on every page. Screening twice is cheaper than shuffling pages."""
        if self.shelves.paged:
            return self.screen(self.summarize(slots, **aggregates))
        return self.screen(slots).selectExpr(
            "*", *(f"{expr} AS {name}" for name, (expr, _) in aggregates.items())
        )

    def winner(self) -> PageAggregate:
        """Return the aggregate for a struct with the winner's creative_id, campaign_id and category."""
        winner_fields = ", ".join(f"{{{name}}} AS {name}" for name in _WINNER_COLUMNS)
        return PageAggregate(
            render_offer_template(
                f"array_max(transform(leaders, at -> struct(page_bid, {self.draw}, {winner_fields})))"
            )
        )

    def run(self, slots: DataFrame, **aggregates: PageAggregate) -> DataFrame:
        """Return one decision per slot: its original columns, outcome, winner, funnel counts and extra aggregates."""
        funnel = {f"candidates_{step}": count(step) for step in self.steps}
        funnel_stages = [
            Stage("size", (), outcomes.NO_FILL_BLOCKING, outcomes.NBR_NO_CREATIVE),
            *self.stages,
        ]
        no_fill_cases = {
            f"WHEN {count_column} = 0 THEN": stage
            for count_column, stage in zip(funnel, funnel_stages)
        }
        outcome_cases = " ".join(
            f"{when} '{stage.outcome}'" for when, stage in no_fill_cases.items()
        )
        nbr_cases = " ".join(
            f"{when} {stage.nbr}" for when, stage in no_fill_cases.items()
        )
        return self.summarize(
            slots,
            winner=self.winner(),
            winner_price=self.top_bid,
            **funnel,
            **aggregates,
        ).selectExpr(
            *slots.columns,
            f"CASE {outcome_cases} ELSE '{outcomes.FILLED}' END AS outcome",
            f"CASE {nbr_cases} END AS nbr",
            *(f"winner.{name} AS winner_{name}" for name in _WINNER_COLUMNS),
            "winner_price",
            *funnel,
            *aggregates,
        )

    def run_for_events(self, slots: DataFrame) -> DataFrame:
        """Like ``run``, with all four result funnel counts. An omitted standard stage repeats the previous count."""
        decisions = self.run(slots)
        funnel_columns = outcomes.FUNNEL_COLUMNS
        for previous, name in zip(funnel_columns, funnel_columns[1:]):
            if name not in decisions.columns:
                decisions = decisions.withColumn(name, col(previous))
        return decisions

    def trace(self, slots: DataFrame) -> DataFrame:
        """Return one row per slot and candidate. ``fate`` is the first rule that dropped it, else outbid or top_bid."""
        drop_reasons = [
            F.when(F.expr(self._drops(rule)), rule.fate)
            for stage in self.stages
            for rule in stage.rules
        ]
        status = coalesce(
            *drop_reasons, F.expr("if(bid_price < top_bid, 'outbid', 'top_bid')")
        ).alias("fate")
        candidates = explode_offers(
            self.screen_with(slots, top_bid=self.top_bid), "initial"
        )
        return candidates.select("record_id", *OFFER_COLUMNS, "top_bid", status)

    def _drops(self, rule: Rule | ListRule) -> str:
        if isinstance(rule, ListRule):
            return f"array_contains({self._listed[rule]}, at)"
        return f"({rule.applies}) AND ({render_offer_template(rule.drops)})"

    def _survivors(self, stage: Stage, positions: str) -> str:
        exclusion_columns = [
            self._listed[rule] for rule in stage.rules if isinstance(rule, ListRule)
        ]
        predicate_rules = [rule for rule in stage.rules if isinstance(rule, Rule)]
        if exclusion_columns:
            positions = (
                f"array_except({positions}, concat({', '.join(exclusion_columns)}))"
            )
        if predicate_rules:
            any_applies = " OR ".join(f"({rule.applies})" for rule in predicate_rules)
            passes = f"({' OR '.join(map(self._drops, predicate_rules))}) IS NOT TRUE"
            positions = (
                f"if({any_applies}, filter({positions}, at -> {passes}), {positions})"
            )
        return positions


def passes_stages(stages: Sequence[Stage]) -> str:
    """Return a SQL predicate that checks whether a joined slot and offer row passes all the given stages."""

    def build_drop_condition(rule: Rule | ListRule) -> str:
        if isinstance(rule, ListRule):
            return f"array_contains(CAST({rule.listed} AS array<string>), string({rule.derived_as or rule.attribute}))"
        return f"({rule.applies}) AND ({rule.drops.format_map({name: name for name in referenced_offer_columns(rule.drops)})})"

    return f"({' OR '.join(build_drop_condition(rule) for stage in stages for rule in stage.rules)}) IS NOT TRUE"


def explode_offers(screened: DataFrame, positions: str) -> DataFrame:
    """Explode ``positions`` into one row per position ``at``, with that offer's columns."""
    # With a plain explode, Spark would infer a filter that evaluates all the stages a second time.
    exploded = screened.selectExpr("*", f"explode_outer({positions}) AS at").filter(
        "at IS NOT NULL"
    )
    return exploded.selectExpr(
        "*", *(f"offer_{name}[at] AS {name}" for name in OFFER_COLUMNS)
    )


def one_offer_per_campaign(offers: DataFrame) -> DataFrame:
    """Deduplicate offers to the lowest creative_id per campaign and size.

    The standard stages treat all of a campaign's creatives of the same size identically.
    """
    campaign_columns = [column for column in OFFER_COLUMNS if column != "creative_id"]
    return offers.groupBy(*SIZE_COLUMNS, *campaign_columns).agg(
        F.min("creative_id").alias("creative_id")
    )
