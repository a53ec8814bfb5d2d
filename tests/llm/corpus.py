"""Small test corpora. All texts are synthetic, and the garbled ones are intentional."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS\n",
    "12 345 6789 !!! ... ### <|endoftext|><|endoftext|> <|endof",
    "it's they'LL 'tis we've\t'd ''s I'm' 're\n\n  x   y \n",
    "naïve cafe\u0301 İstanbul ΟΔΟΣ 漢字かな 🙂👩\u200d👩\u200d👧 \ufeffbom \ufffd",
    "no\u00a0break\u2003wide\u2028line\x85next\x1cfile \0nul\0",
    "a" * 3000,
    "again and " * 200,
    "same line\nsame line\nsame line \r\nSame line\n\n\nsame line",
]

# The operators' intermediate and output column names, which input documents may also use.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "document",
        "row",
        "kept",
        "digest",
        "locator",
        "content",
        "size",
        "node",
        "lines",
    ),
    *(
        "host",
        "removed",
        "runs",
        "edit",
        "ids",
        "length",
        "offset",
        "piece",
        "score",
        "held_out",
    ),
    *("new_text", "file", "mask", "_metadata", "with.dot and space"),
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def random_text(num_words, seed):
    """Generate ``num_words`` random words. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(num_words)
    )


def mutate_text(text, num_edits, seed):
    """Return ``text`` with approximately ``num_edits`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = random_text(1, f"{seed}-{i}")
    return " ".join(words)


def make_document(doc_id, text, lang="en", source="site"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents():
    """Build rows covering nulls in every column, multi-chunk text, and duplicate rows and IDs."""
    base_text = random_text(80, "usual")
    long_text = "\n".join(random_text(100, f"long {line}") for line in range(1400))
    return [
        *make_documents([*EDGE_CASE_TEXTS, long_text]),
        *[make_document(100, base_text)] * 3,
        make_document(100, random_text(80, "same id")),
        make_document(None, base_text),
        make_document(None, random_text(80, "no id"), None, None),
        make_document(-5, mutate_text(base_text, 1, "near"), None, None),
        make_document(2**62, random_text(30, "large id"), "xx", ""),
        make_document(None, None, None, None),
    ]


def create_documents_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(
        num_partitions
    )


def write_documents(folder, rows, extra_columns=()):
    """Append ``rows`` as a new file to the ``documents`` table in ``folder``; return ``folder``."""
    table = pa.Table.from_pylist(rows, SCHEMA)
    for name in extra_columns:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    table_path = folder / "documents.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_path / f"{len(list(table_path.iterdir()))}.parquet")
    return str(folder)
