"""Score documents with a hierarchical Pitman-Yor language model trained on the same corpus."""

from __future__ import annotations

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.llm import exchange, gibbs
from wordkin.llm.batches import flatten_lists, lengths_to_segment_ids
from wordkin.llm.documents import sanitized_text
from wordkin.llm.gram_counts import CountedCorpus, BlockNgrams, read_totals
from wordkin.llm.pitman_yor import Counts, Prior, Sweep, mean_prediction

BASE_SMOOTHING = 0.1

SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def _score_block(
    block: pa.Table, replies: pa.Table, sweeps: list[Sweep], total: int
) -> pa.Table:
    ngrams, (totals, _) = BlockNgrams.of(block), read_totals(
        replies.filter(pc.field("is_total"))
    )
    joined_counts = exchange.decode_replies(
        replies.filter(~pc.field("is_total"))
    ).reshape(-1, len(sweeps), 2)
    word_counts = totals[ngrams.key_of_word]
    is_bigram = ngrams.bigrams[0] >= 0
    bigrams = ngrams.bigrams.compress(is_bigram, axis=1).astype(np.intp)
    counts = Counts(ngrams.words, word_counts, bigrams, totals[is_bigram])
    log_probs = np.zeros(len(totals))
    log_probs[is_bigram] = np.log10(
        mean_prediction(counts, sweeps, joined_counts.transpose(1, 2, 0).copy())
    )
    unigram_probs = (word_counts + BASE_SMOOTHING) / (
        total + BASE_SMOOTHING * (sweeps[0].n_words + 1)
    )

    lengths = flatten_lists(block["lengths"])
    sum_by_document = partial(np.bincount, lengths_to_segment_ids(lengths))
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "trained": pc.list_flatten(block["trains"]),
            "n_tokens": lengths,
            "n_known": sum_by_document((word_counts > 0)[ngrams.tokens]).astype(
                np.int64
            ),
            "base_score": sum_by_document(np.log10(unigram_probs)[ngrams.tokens]),
            "score": sum_by_document(log_probs[ngrams.key_of_token]),
        }
    )


def score(
    docs_df: DataFrame,
    trains: Column,
    prior: Prior = Prior(),
    burn_in: int = 2,
    samples: int = 3,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score all rows.

    Tokens are the ASCII-lowercased words plus an end-of-text token, which is the only token of a
    null or empty text. Duplicate rows are counted every time they occur. Returns, for each row,
    ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and

    * ``score``, the text's log10 probability, and the corresponding ``perplexity``. Each token's
      probability is averaged over ``samples`` Gibbs samples after discarding the first ``burn_in``;
    * ``base_score``, the log10 probability under an additively smoothed unigram baseline.

    With no training rows, every token is out of vocabulary and both scores are 0.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError(
            "burn_in must not be negative, and one sample is needed at least"
        )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        trains.eqNullSafe(True).alias("trains"),
    )
    corpus = CountedCorpus.of(texts_df)
    sweeps, seatings = zip(
        *islice(gibbs.sample(corpus, prior), burn_in, burn_in + samples + 1)
    )
    replies_df = corpus.totals.withColumn("is_total", F.lit(True)).union(
        gibbs.look_up_seatings(corpus, seatings).withColumn("is_total", F.lit(False))
    )
    score_fn = partial(_score_block, sweeps=list(sweeps), total=corpus.n_training)
    return exchange.cogroup(
        corpus.blocks, replies_df, "block", score_fn, SCORE_SCHEMA
    ).selectExpr(
        "*",
        f"{corpus.n_training}L AS train_tokens",
        "power(10, -score / n_tokens) AS perplexity",
    )
