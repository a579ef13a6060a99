"""Token totals for every context limit, from one exact histogram of document lengths.

Documents are encoded once and counted by length. All later questions read the
histogram alone: sums from its long end give, for every limit, how many documents
are longer, how many tokens there are in all and how many are left when longer
documents are cut.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the rank files' tokenizers part a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counts(docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_tokens``: the encoded length of each whole text; nulls have length 0.

    ``rank_file`` lists a byte-level vocabulary as base64 tokens and ranks, by
    default the English one in the folder that ``TOKENIZER_DIR`` names. The driver
    reads it, so executors need no copy.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            counts = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        of_batches, "id long, n_tokens long"
    )


def length_histogram(counts: DataFrame) -> DataFrame:
    """``n_tokens``, ``docs``: how many documents have each length that occurs."""
    return counts.groupBy("n_tokens").agg(F.count("*").alias("docs"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """One row for every length that occurs, taken as a context limit.

    ``docs`` have exactly this length, ``docs_within`` at most this one;
    ``share_within`` is their share, so the first row at 0.5 or more is the median.
    ``tokens_within`` counts the tokens of documents that fit whole and
    ``tokens_truncated`` those left when longer ones are cut to the limit. Limits
    between two lengths follow from the row below: every further token of the
    limit adds one for each of the ``docs_longer``. The table is as long as there are
    different lengths; an empty corpus gives no rows.
    """
    up = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    longer = F.coalesce(F.sum("docs").over(down), F.lit(0))
    within = F.sum(F.col("docs") * F.col("n_tokens")).over(up)
    return histogram.select(
        "n_tokens",
        "docs",
        F.sum("docs").over(up).alias("docs_within"),
        longer.alias("docs_longer"),
        (F.sum("docs").over(up) / F.sum("docs").over(whole)).alias("share_within"),
        within.alias("tokens_within"),
        (within + F.col("n_tokens") * longer).alias("tokens_truncated"),
    )
