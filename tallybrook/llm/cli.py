"""Corpus preprocessing commands. Each reads a Parquet table and writes its result to a folder."""

import inspect
import posixpath
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallybrook.cli.arguments import (
    FILES_PER_BATCH,
    Argument,
    argument,
    key_and_value,
    combine_arguments,
)
from tallybrook.llm.dedup.exact import Deduplicator
from tallybrook.llm.dedup.near import drop_near_duplicates
from tallybrook.llm.dedup.passages import (
    LINE_WORDS,
    PASSAGE_WORDS,
    remove_duplicate_passages,
)
from tallybrook.llm.dedup.shingles import Similarity
from tallybrook.llm.html.examples import generate_example_blocks
from tallybrook.llm.html.extraction import extract_text
from tallybrook.llm.html.tree import train_tree
from tallybrook.llm.language import train_language_profiles
from tallybrook.llm.quality import apply_rules
from tallybrook.llm.queries import (
    BYTE_VOCABULARY,
    END_ID,
    SEQUENCE_TOKENS,
    WORD_VOCABULARY,
)
from tallybrook.llm.scoring.events import score_documents
from tallybrook.llm.scoring.ppm import train_ppm
from tallybrook.llm.tokens.bpe import encode_texts
from tallybrook.llm.tokens.encoding import encode_documents
from tallybrook.llm.tokens.files import write_token_files
from tallybrook.llm.tokens.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tallybrook.llm.tokens.vocabulary import Vocabulary
from tallybrook.session import build_session
from tallybrook.storage.tables import ResultTable, read_output

type Command = Callable[[DataFrame, Namespace], DataFrame]

COMMANDS: dict[str, tuple[Command, tuple[Argument, ...]]] = {}

_TRAINING = argument(
    "--training", help="the table to learn from; by default the source"
)
_TOKENS = combine_arguments(
    argument(
        "--vocabulary", default=WORD_VOCABULARY, help="a file of the tokenizers library"
    ),
    argument(
        "--end-id", type=int, default=END_ID, help="the id that ends each document"
    ),
)


def command(*command_args: Argument) -> Callable[[Command], Command]:
    """Register a subcommand that takes the source table and returns the table it wrote."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, command_args
        return handler

    return register


@command(
    argument(
        "--labelled", help="a table of labelled blocks; by default built-in examples"
    )
)
def extract(pages: DataFrame, options: Namespace) -> DataFrame:
    """Extract the main text of web pages."""
    spark = pages.sparkSession
    blocks_df = (
        read_output(spark, options.labelled)
        if options.labelled
        else generate_example_blocks(spark)
    )
    return _write(extract_text(pages, train_tree(blocks_df)), options)


@command(_TRAINING)
def language(documents: DataFrame, options: Namespace) -> DataFrame:
    """Predict each document's language using profiles trained on labelled documents."""
    return _write(
        train_language_profiles(_load_training_data(documents, options)).predict(
            documents
        ),
        options,
    )


@command(
    argument("--host", default="source", help="the column that names a document's site")
)
def quality(documents: DataFrame, options: Namespace) -> DataFrame:
    """Remove per-host boilerplate lines and drop documents that fail the quality rules."""
    return _write(apply_rules(documents, host=options.host), options)


@command(FILES_PER_BATCH)
def exact_dedup(documents: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate new files incrementally and report which documents to keep across all files."""
    state_dir = posixpath.join(options.output, "_state")
    spark = documents.sparkSession
    schema = documents.schema
    deduplicator = Deduplicator(
        spark, options.source, schema, state_dir, options.files_per_batch
    )
    return _write(deduplicator.catch_up(), options)


@command(
    argument("--words", type=int, default=Similarity.words, help="words in a shingle"),
    argument(
        "--percent",
        type=int,
        default=Similarity.percent,
        help="least Jaccard similarity",
    ),
)
def near_dedup(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return _write(
        drop_near_duplicates(documents, Similarity(options.words, options.percent)),
        options,
    )


@command(
    argument(
        "--line-words", type=int, default=LINE_WORDS, help="shortest line to remove"
    ),
    argument(
        "--passage-words",
        type=int,
        default=PASSAGE_WORDS,
        help="shortest other passage",
    ),
)
def passages(documents: DataFrame, options: Namespace) -> DataFrame:
    """Remove duplicate lines and passages, keeping the first occurrence."""
    return _write(
        remove_duplicate_passages(documents, options.line_words, options.passage_words),
        options,
    )


@command(_TRAINING)
def score(documents: DataFrame, options: Namespace) -> DataFrame:
    """Compute each document's log probability under a PPM model."""
    scored_df = score_documents(
        documents, {"ppm": train_ppm(_load_training_data(documents, options))}
    )
    return _write(scored_df.select("doc_id", "ppm.*"), options)


@command(
    argument("--vocabulary", default=BYTE_VOCABULARY, help="a byte-level BPE file")
)
def encode(documents: DataFrame, options: Namespace) -> DataFrame:
    """Encode each document as byte-level BPE token ids."""
    return _write(
        encode_texts(documents, _load_vocabulary(documents, options)), options
    )


@command(
    _TOKENS,
    argument("--capacity", type=int, default=SEQUENCE_TOKENS, help="tokens at most"),
)
def pack(documents: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize documents and pack them into as few training sequences as possible."""
    encoded_df = encode_documents(
        documents, _load_vocabulary(documents, options), options.end_id
    )
    packed_df = pack_pieces(
        split_into_pieces(encoded_df, options.capacity), options.capacity
    )
    return _write(assemble_sequences(packed_df), options)


@command(_TOKENS)
def token_files(documents: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize documents and write compressed token files with a manifest."""
    vocabulary = _load_vocabulary(documents, options)
    return write_token_files(documents, vocabulary, options.output, options.end_id)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = ArgumentParser(prog="tallybrook.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master URL; by default the launcher's")
    parser.add_argument(
        "--conf", action="append", default=[], type=key_and_value, help="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(handler))
        subparser.add_argument(
            "source", help="a Parquet table, or an earlier command's output"
        )
        subparser.add_argument(
            "output", help="the folder for the result; a rerun replaces it"
        )
        combine_arguments(*arguments)(subparser)
        subparser.set_defaults(run=handler)
    options = parser.parse_args(argv)
    spark = build_session(options.master, dict(options.conf))
    print(f"{options.run(read_output(spark, options.source), options).count()} rows")


def _load_training_data(documents: DataFrame, options: Namespace) -> DataFrame:
    return (
        read_output(documents.sparkSession, options.training)
        if options.training
        else documents
    )


def _load_vocabulary(documents: DataFrame, options: Namespace) -> Vocabulary:
    return Vocabulary(documents.sparkSession, options.vocabulary)


def _write(df: DataFrame, options: Namespace) -> DataFrame:
    return ResultTable(df.sparkSession, options.output).replace(df)
