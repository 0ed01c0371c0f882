"""Builders for synthetic texts and document DataFrames."""

import random
import re

from pyspark.sql.functions import array, create_map, lit, timestamp_millis

from tests.samples import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row size host words lines kept clean node bucket record keeper digest length lot cell origin
    copies target blob rules path component links identity document spans piece start offset ids
    sequence_id segments state score lang_pred letters count _salt odd.name
""".split()


def make_text(seed, num_words, per_line=0):
    """Generate random words, ``per_line`` to a line (a single line by default).

    Texts from different seeds have no word sequences in common.
    """
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]
    step = per_line or num_words or 1
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_random_words(text, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words in a single-line text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def words_in(text):
    """Split text on ASCII whitespace, treating null as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, source[, lang]])`` tuples."""

    def make_row(doc_id, text, source="web", lang="en"):
        return doc_id, text, lang, source, None if text is None else len(text)

    return make_dataframe(
        spark, DOCUMENT_SCHEMA, [make_row(*fields) for fields in rows]
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    non_string_columns = {
        "end": timestamp_millis(lit(1)),
        "n": create_map(lit("k"), array(lit(1))),
    }
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
        | non_string_columns
    )


def make_edge_case_rows():
    """Return rows covering nulls in each column, empty and long texts, and duplicate rows and ids."""
    duplicate_row = (5, make_text("repeated", 80))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, make_text("long", 60_000, per_line=3_000), None, None),
        duplicate_row,
        duplicate_row,
        (5, make_text("same id", 70), "other"),
        (None, make_text("no id", 90)),
        (None, None, None, None),
        (6, "漢字 \U0001f600 a b \x00"),
    ]


def sort_rows(rows):
    """Sort tuples with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
