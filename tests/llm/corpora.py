"""Small test corpora. All text, insults and personal data are synthetic."""

import random

from pyspark.sql.functions import create_map, lit

from shelfgate.session import create_small_df

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "1234 5678 !!",
    "no\N{NO-BREAK SPACE}break em\N{EM SPACE}space unit\x1fsep nul\x00byte next\x85line",
    "\N{ZERO WIDTH NO-BREAK SPACE}ÉCOLE école İstanbul ß 😀😀 中文 e\N{COMBINING ACUTE ACCENT}",
    "a a a a a a a a a a",
    "line\nline\r\nline\n\n \n \nline",
]
SYLLABLES = {
    "aa": "ka ri to na mi su ke lo".split(),
    "bb": "sch ung ber keit ach ver ö ein".split(),
    "cc": "ou eau tre ç ment é aux que".split(),
}
INSULTS = ["zorblat", "quixnerd", "blarghead", "snivwit"]


def prose(seed, words=120, language="aa"):
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(tokens)


def insulting(seed, words=120):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for index in rng.sample(range(words), 2 + words // 40):
        tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens)


def make_documents(spark, texts, ids=None):
    rows = [
        (doc_id, text, "aa", f"source{index % 7}", None if text is None else len(text))
        for index, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]
    return create_small_df(spark, rows, DOCUMENTS_DDL).coalesce(2)


def with_clashing_columns(docs, *column_names):
    """Add columns that collide with an operator's internal or output names, plus some edge cases."""
    internal_names = (
        "_fields",
        "_salt",
        "_key",
        "_score",
        "_digest",
        "_rank",
        "_found",
        "a.b",
        "row",
    )
    clashing_columns = {name: lit("mine") for name in (*internal_names, *column_names)}
    return docs.withColumns(clashing_columns | {"extras": create_map(lit("k"), lit(1))})


def collect_by_key(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}


def keeps_clashing_columns(row):
    return {row[name] for name in ("_fields", "_key", "_found", "a.b", "row")} == {
        "mine"
    }


def has_no_python_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("Python", "Pandas", "Arrow"))
