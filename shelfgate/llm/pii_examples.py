"""Training examples for corpora without PII annotations. All values here are synthetic.

PII and non-PII values are injected into passages from the corpus, with and without context
keywords, so that the model has to weigh format against context.
"""

from __future__ import annotations

import json
from itertools import product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    isnull,
    left,
    lit,
    pmod,
    regexp_replace,
    size,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from shelfgate.llm.columns import record, sanitize_text, with_struct_fields

_PASSAGE_CHARS = 60
# Each placeholder in a template is replaced with one random character from its alphabet.
_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "*": ascii_letters + digits,
}
# Templates that are PII in any context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~~ [at] ~~~~~~~ [dot] com",
        "~~~.~~~~~~##(at)~~~~~.org",
        "~~~~~~[at]~~~~[dot]~~",
        "~~~~ at ~~~~~~ dot com",
        "~.~~~~~~ AT ~~~~~~~~~ DOT net",
    ),
    "ip": (
        "2%%%:%%%:%%%%:%%%%:%%:%%%%:%%%:%%%%",
        "2%%%:%%%::%%%%:%%",
        "fe80::%%%%",
        "2%%%:%%%::#",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "(###)###-####",
    ),
    "national_id": ("###-##-####",),
    "bank_account": (
        "^^## #### #### #### #### ##",
        "^^##^^^^" + "#" * 14,
        "^^" + "#" * 20,
    ),
    "secret": (
        "sk_live_#" + "*" * 23,
        "ghp_#" + "*" * 35,
        "AKIA^^#^^^^#^^^^^#^^",
        "sk-#" + "*" * 47,
    ),
}
# Templates that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~~~ at ~~~~~~~.com", "~~~~ @ ~~~~~~.org"),
    "card": (*(sep.join(["####"] * 4) for sep in ("", " ", "-", ".")), "#" * 15),
    "phone": (
        "##########",
        "### ### ####",
        "0## ########",
        "0# ## ## ## ##",
        "###-####",
        "0###/######",
    ),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("##/##/19##", "19##-0#-1#", "##.##.19##", "#/#/20##"),
    "secret": (
        *("#".ljust(length, "%") for length in (32, 40, 64)),
        "#" + "*" * 19,
        "#^" * 20,
        "*#" * 21 + "==",
    ),
}
_NON_PII_TEMPLATES = (
    "##:##:##",
    "20##-0#-1# ##:##",
    "19##-20##",
    "# ### ###",
    "###.###.###",
    "#.########",
    "##.#.####.###",
    "3##.4##.5##.6##",
    "978-#-###-#####-#",
    "## ## ## ##",
    "#############",
    "(20##) ###-###",
    "%%%%%%%#-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~/20##/~~~~~~-~~~-~~~~~",
    "~~~~~~_~~~~~~~_v#_~~~",
    "^^##########",
    "~~~~ at ~~~ dot ~~~~~~",
)
_PII_PREFIXES = {
    "email": ("email: ", "Contact ", "write to ", "E-Mail "),
    "ip": ("IP ", "client address: ", "login from "),
    "card": ("card ", "Visa: ", "credit card number ", "Karte ", "tarjeta: "),
    "phone": ("phone: ", "Call ", "tel. ", "call me on ", "Mobile ", "Telefon: "),
    "national_id": ("SSN ", "ssn: ", "social security number ", "passport no. "),
    "bank_account": ("IBAN ", "account: ", "transfer to "),
    "birth_date": ("born ", "DOB: ", "date of birth ", "geboren am "),
    "secret": (
        'token = "',
        "API_KEY=",
        "secret: ",
        "Bearer ",
        "password ",
        "the key is ",
    ),
}
_NON_PII_PREFIXES = (
    *(
        "order ",
        "Invoice no. ",
        "tracking number: ",
        "serial ",
        "ISBN ",
        "version ",
        "Ref: ",
    ),
    *(
        "commit ",
        'checksum = "',
        "sha256: ",
        "published ",
        "total = ",
        'value = "',
        "note: ",
    ),
)


def generate_synthetic_examples(
    docs: DataFrame,
    num_examples: int = 8_000,
    sample_rows: int = 500,
    text: str = "text",
) -> DataFrame:
    """Generate `num_examples` rows of `text` with ground-truth `spans` for `fit_pii`.

    The surrounding text comes from at most `sample_rows` documents sampled by hash, with anything
    that could be real PII removed.
    """
    sanitized = sanitize_text(text)
    passage = substring(
        sanitized, (F.length(sanitized) / 2).cast("int"), _PASSAGE_CHARS
    ).alias("passage")
    sample = docs.select(passage).orderBy(xxhash64("passage")).limit(sample_rows)
    scrubbed = sample.select(regexp_replace("passage", r"[^\p{L}.,]+", " "))
    passages = _json_literal(
        sorted(row[0] for row in scrubbed.collect()) or [""], "array<string>"
    )
    before = concat(_choose_by_hash(passages, lit("before")), lit(" "))
    after = concat(lit(" "), _choose_by_hash(passages, lit("after")))
    return _inject_value(docs.sparkSession.range(num_examples), before, after).drop(
        "known"
    )


def inject_synthetic_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Inject a value at a word boundary of each full document, to calibrate `fit_pii` thresholds.

    Each row has `text`, the injected `spans`, and `known`, the start and end of the injected value
    whether or not it is PII. The rest of the text is unchanged and may contain unlabeled PII. The
    value and its position are determined by the hash of the text.
    """
    padded = concat(sanitize_text(text), lit(" "))
    df = with_struct_fields(docs, record(ended=padded)).select(
        "ended", xxhash64("ended").alias("id")
    )
    search_start = pmod(xxhash64("id", lit("place")), F.length("ended")).cast("int") + 1
    df = with_struct_fields(
        df, record(space=F.position(lit(" "), "ended", search_start))
    )
    return _inject_value(df, left("ended", "space"), substr("ended", "space"))


def _inject_value(df: DataFrame, before: Column, after: Column) -> DataFrame:
    """Insert a prefix and a value, both determined by the row's `id`, between two text columns."""
    specs = _json_literal(_list_injection_specs(), "array<array<string>>")

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = try_element_at(
            _json_literal(_ALPHABETS, "map<string, string>"), char
        )
        return _choose_by_hash(split(coalesce(alphabet, char), ""), position)

    spec = specs[pmod("id", size(specs)).cast("int")]
    parts = record(
        kind=spec[0],
        lead=concat(before, spec[1]),
        value=array_join(transform(split(spec[2], ""), fill_placeholder), ""),
    )
    offsets = {"start": F.length("lead"), "end": F.length("lead") + F.length("value")}
    span = record(kind=col("kind"), **offsets)
    return with_struct_fields(df, parts).select(
        concat("lead", "value", after).alias("text"),
        when(isnull("kind"), array()).otherwise(array(span)).alias("spans"),
        record(**offsets).alias("known"),
    )


def _choose_by_hash(items: Column, *seeds: Column) -> Column:
    return items[pmod(xxhash64("id", *seeds), size(items)).cast("int")]


def _list_injection_specs() -> list[tuple[str | None, str, str]]:
    """List every (kind, prefix, template) to inject. The kind is None for non-PII values."""
    empty_prefixes = ("",) * 4
    specs = list(
        product([None], (*empty_prefixes, *_NON_PII_PREFIXES), _NON_PII_TEMPLATES)
    )
    for kind, templates in _UNAMBIGUOUS_TEMPLATES.items():
        specs += product([kind], (*empty_prefixes, *_PII_PREFIXES[kind]) * 2, templates)
    for kind, templates in _AMBIGUOUS_TEMPLATES.items():
        specs += product([kind], _PII_PREFIXES[kind] * 2, templates)
        specs += product([None], (*empty_prefixes, *_NON_PII_PREFIXES), templates)
    return specs


def _json_literal(value: list | dict, ddl: str) -> Column:
    return from_json(lit(json.dumps(value)), ddl)
