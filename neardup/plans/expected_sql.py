"""Plain SQL statements of what some jobs return, for checking them with another engine.

Each ``sql/<name>.sql`` reads the tables as views named after them
(``articles``, ``pair_judgements`` ...) and returns the rows and columns of
the job of that name.
"""

from __future__ import annotations

from importlib import resources

NAMES = [
    "current_corpus",
    "unigram_vocabulary",
    "shingle_vocabulary",
    "judgement_consensus",
    "late_arrivals_by_collection",
    "exact_duplicate_texts",
]


def load(name: str) -> str:
    return (resources.files("neardup.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
