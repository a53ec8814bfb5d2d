"""Tests for the corpus CLI commands, using synthetic documents and pages."""

import pytest

from tallybrook.llm.cli import COMMANDS, main
from tests.llm.corpus import make_documents, random_text, write_documents
from tests.support import add_parquet_file

# Maps each command line to its expected output row count.
RUNS = {
    "extract": 1,
    "language": 4,
    "quality --host lang": 3,
    "exact-dedup --files-per-batch 1": 4,
    "near-dedup --words 1 --percent 50": 2,
    "passages --line-words 2": 3,
    "score": 4,
    "encode": 4,
    "pack --capacity 10000": 1,
    "token-files --end-id 0": 4,
}


def test_all_commands_are_covered():
    assert {line.split()[0] for line in RUNS} == set(COMMANDS)


@pytest.mark.parametrize("line", RUNS)
def test_command_writes_expected_row_count(spark, tmp_path, output, capsys, line):
    text = random_text(30, 0)
    write_documents(
        tmp_path, make_documents([text, text, f"{text} {random_text(20, 1)}", "short"])
    )
    page = {"page_id": 1, "url": "https://example.org/", "html": f"<main>{text}"}
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    add_parquet_file(tmp_path / "pages.parquet", [page], schema)

    command, *options = line.split()
    source_path = tmp_path / (
        "pages.parquet" if command == "extract" else "documents.parquet"
    )
    main([command, str(source_path), output, *options])
    assert capsys.readouterr().out == f"{RUNS[line]} rows\n"
