"""Small test corpora. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from freightflow.sources.tables import literal_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ASCII_WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ly"],
    "bb": ["sch", "ei", "ung", "ä", "ver", "ch", "tz", "ge", "keit", "ü"],
    "cc": ["ко", "ра", "ни", "ст", "ов", "ль", "пр", "ем", "ую", "да"],
}


def words(seed, n_words: int, lang: str = "aa") -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words: int = 60, lang: str = "aa") -> str:
    return " ".join(words(seed, n_words, lang))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def document_rows(entries) -> list[tuple]:
    """Build rows matching ``DOCUMENTS_SCHEMA`` from texts, ``(doc_id, text)`` or ``(doc_id, text, lang)``."""
    normalized = [
        (*entry, "aa")[:3] if isinstance(entry, tuple) else (i, entry, "aa")
        for i, entry in enumerate(entries)
    ]
    return [
        (doc_id, text, lang, "web", None if text is None else len(text))
        for doc_id, text, lang in normalized
    ]


def documents(spark, entries):
    return literal_table(spark, DOCUMENTS_SCHEMA, document_rows(entries)).coalesce(2)


def write_corpus(data_dir, entries, labels=(), benchmark=()) -> str:
    """Write ``documents``, ``labels`` from ``(doc_id, quality)`` and ``benchmark`` from ``(item_id, text)``."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            document_rows(entries),
            dict(
                doc_id=long_type,
                text=string_type,
                lang=string_type,
                source=string_type,
                n_chars=long_type,
            ),
        ),
        "labels": (labels, dict(doc_id=long_type, quality=pa.int32())),
        "benchmark": (benchmark, dict(item_id=long_type, text=string_type)),
    }
    for name, (records, column_types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in records], pa.schema(column_types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


# Null, empty, whitespace-only, special-character and very long texts; null and duplicate ids; duplicate rows.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "1234 !!! ---", None),
    (9005, "Ünï CODE İ ß 😀😀 é \x00 \x1c\x85  don't 日本語\r\nI'LL  x"),
    (9006, "\n".join(generate_text(f"long {line}", 40) for line in range(2200))),
    (9007, "z" * 70_000),
    (9008, generate_text("twice")),
    (9008, generate_text("twice")),
    (9009, generate_text("one of an id")),
    (9009, generate_text("other of an id")),
    (None, generate_text("no id")),
    (None, generate_text("twice")),
    (-(2**63), "one"),
    (2**62, "two words"),
]
