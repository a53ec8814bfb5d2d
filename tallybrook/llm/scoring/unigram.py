"""A baseline unigram language model with add-one (Laplace) smoothing."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10

from tallybrook.llm.core.ragged import Ragged
from tallybrook.llm.core.steps import store
from tallybrook.llm.core.words import Words
from tallybrook.llm.scoring.events import Events, count_events

_END_TOKEN = 0


@dataclass(frozen=True)
class UnigramModel:
    """A token with count c has probability (c + 1) / (``n_tokens`` + ``n_distinct`` + 1)."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @property
    def events(self) -> Events:
        return _tokens

    def seen(self) -> DataFrame:
        return self.counts.withColumn("log_p", self._log_p(col("count")))

    def price(self, occurrences: DataFrame) -> DataFrame:
        count = coalesce("count", lit(0))
        with_counts = occurrences.join(self.counts, "event", "left")
        return with_counts.withColumns({"log_p": self._log_p(count), "seen": count > 0})

    def _log_p(self, count: Column) -> Column:
        return log10((count + 1) / (self.n_tokens + self.n_distinct + 1))


def train_unigram(documents: DataFrame) -> UnigramModel:
    """Train on each row's words plus one end token, including duplicate rows and null texts."""
    counts = store(count_events(documents, _tokens))
    n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts, n_tokens or 0, n_distinct)


def _tokens(texts: Ragged) -> Ragged:
    words = Words(texts).hashes
    with_end_tokens = np.insert(
        words.values.view(np.int64), words.offsets[1:], _END_TOKEN
    )
    return Ragged(with_end_tokens, words.offsets + np.arange(len(words.offsets)))
