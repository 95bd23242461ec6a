"""A quality classifier co-trained on two feature views: text content and page metadata."""

from bidloom.llm.quality.cotraining import (
    QualityModel,
    fit_quality,
    keep_good,
    score_quality,
)

__all__ = ["QualityModel", "fit_quality", "keep_good", "score_quality"]
