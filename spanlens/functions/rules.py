"""Default rule tables of the cleaning and tagging jobs.

Every table here is a default; the operators take them as arguments.
"""

from __future__ import annotations

# Entity classes with their semantic type codes, in precedence order (first wins).
# A code that is not listed maps to MISC, which ranks last.
TYPE_CODES: dict[str, tuple[str, ...]] = {
    "GENE_PROTEIN": ("T028", "T085", "T086", "T087", "T116"),
    "DRUG": ("T121", "T122", "T127", "T131"),
    "DISEASE": ("T019", "T020", "T046", "T047", "T048", "T191"),
    "SYMPTOM": ("T184",),
    "ANATOMY": ("T022", "T023", "T024", "T029", "T030"),
    "CELL_LINE": ("T025", "T026"),
    "DIAGNOSTIC_TEST": ("T034", "T059", "T060"),
    "TREATMENT": ("T061",),
    "CHEMICAL": ("T103", "T104", "T109", "T120", "T197"),
    "QUANTITY": ("T080", "T081", "T082"),
}
DEFAULT_TYPE = "MISC"

# Class precedence used to settle surface-form conflicts, best first.
PRECEDENCE: tuple[str, ...] = (
    "GENE_PROTEIN", "DRUG", "DISEASE", "SYMPTOM", "ANATOMY", "CELL_LINE",
    "DIAGNOSTIC_TEST", "TREATMENT", "CHEMICAL", "QUANTITY", "MISC",
)

# Whole-mention texts (lowercased) that are never entities.
STOP_MENTIONS: tuple[str, ...] = (
    "the", "a", "an", "of", "in", "is", "was", "and", "or", "to", "for",
    "study", "results", "analysis",
)

# Function words (lowercased) trimmed from the start of a mention span:
# determiners, adpositions and coordinating conjunctions.
TRIM_WORDS: tuple[str, ...] = (
    "a", "about", "after", "an", "and", "any", "at", "before", "between",
    "both", "but", "by", "during", "each", "for", "from", "in", "into", "nor",
    "of", "on", "or", "some", "the", "these", "this", "those", "through", "to",
    "under", "with", "without",
)

# The same by part of speech, for callers with a tagged token table.
TRIM_POS: tuple[str, ...] = ("ADP", "DET", "CCONJ")

MIN_MENTION_CHARS = 3

# Stratum of a document without entities.
NO_ENTITY = "NO_ENTITY"

# Type given to every dictionary match.
DICTIONARY_TYPE = "ENTITY"

# Subword sequence limits and special piece ids of the tagger vocabulary.
MAX_SEQUENCE = 512
MAX_WORD_CHARS = 100
PAD_ID, UNK_ID, CLS_ID, SEP_ID = 0, 1, 2, 3
IGNORE_LABEL = -100

SPLIT_SEED = 42
SPLITS: tuple[str, ...] = ("train", "validation", "test")


def entity_classes() -> list[str]:
    """The eleven entity classes, sorted by name."""
    return sorted(PRECEDENCE)


def tag_list(classes: list[str] | None = None) -> list[str]:
    """BIO tags of the given classes sorted ascending by code point (23 for all classes)."""
    classes = entity_classes() if classes is None else classes
    return sorted([f"B-{c}" for c in classes] + [f"I-{c}" for c in classes] + ["O"])
