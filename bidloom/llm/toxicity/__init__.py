"""Toxicity classification using multiple-instance learning: train on document labels and score sentences."""

from bidloom.llm.toxicity.model import ToxicityModel, fit_toxicity, score_toxicity

__all__ = ["ToxicityModel", "fit_toxicity", "score_toxicity"]
