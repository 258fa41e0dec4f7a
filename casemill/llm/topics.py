"""Assign broad topics by keyword matching, for mixing corpora that have no topic labels."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.llm.frames import evaluate_once

# Keywords or word stems that identify each topic.
TOPIC_KEYWORDS = {
    "legal": ("licens", "copyright", "rights reserved"),
    "computing": ("password", "token", "software", "http"),
    "commerce": ("price", "shipping", "discount"),
    "science": ("theorem", "experiment"),
}


def match_keyword_topic(
    text: Column | str, topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword anywhere in the lowercased text, or `general`."""

    def match_topic(lower_text: Column) -> Column:
        matches = [
            F.when(reduce(or_, map(lower_text.contains, topics[name])), name)
            for name in topics
        ]
        return F.coalesce(*matches, F.lit("general"))

    return evaluate_once(F.lower(text), match_topic)
