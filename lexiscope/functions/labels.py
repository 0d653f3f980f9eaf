"""Label rules: normalising annotations and turning scores into classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid gold labels per annotation task.
SENTIMENT_CLASSES = ("negative", "neutral", "positive")
MODERATION_CLASSES = ("regular", "offensive", "hateful")
TASK_CLASSES = {"sentiment": SENTIMENT_CLASSES, "moderation": MODERATION_CLASSES}


def normalise(label: Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends and lower-case."""
    return F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))


def valid_label(label: Column, task: Column) -> Column:
    """The normalised label if it is valid for its task, else null."""
    norm = normalise(label)
    expr = None
    for name, classes in TASK_CLASSES.items():
        cond = (task == F.lit(name)) & norm.isin(*classes)
        expr = F.when(cond, norm) if expr is None else expr.when(cond, norm)
    return expr


def valid_for(label: Column, classes: tuple[str, ...]) -> Column:
    norm = normalise(label)
    return F.when(norm.isin(*classes), norm)


def three_way(score: Column) -> Column:
    """positive above 0, negative below 0, neutral at 0; null stays null."""
    return (
        F.when(score > 0, F.lit("positive"))
        .when(score < 0, F.lit("negative"))
        .when(score == 0, F.lit("neutral"))
    )


def token_polarity(score: Column) -> Column:
    """Two-way polarity of a word score: 0 counts as positive."""
    return F.when(score >= 0, F.lit("positive")).when(score < 0, F.lit("negative"))
