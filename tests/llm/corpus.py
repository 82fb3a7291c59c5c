"""Helpers for building small synthetic test corpora."""

import random

from rxassay.sources.tables import create_local_df

DOCUMENT_DDL = "doc_id bigint, text string"
# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = """row count digest size lines node bucket blob origin lot document repeats found guess host slots
    old new outcome keeper quotas _salt""".split()


def words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def make_sentence(seed, count=10):
    return " ".join(words(seed, count))


def make_lines(seed, count):
    return [make_sentence(f"{seed}/{i}", 6) for i in range(count)]


def make_documents_df(spark, rows, ddl=DOCUMENT_DDL):
    return create_local_df(spark, rows, ddl).repartition(3)


def with_conflicting_columns(df, *output_columns):
    """Add extra columns whose names collide with the operators' temporary columns and the given output columns."""
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in dict.fromkeys((*CONFLICTING_COLUMNS, *output_columns))
        ),
    )


def assert_extra_columns_preserved(rows, *overwritten_columns):
    assert rows and all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
