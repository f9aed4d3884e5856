"""Toxicity scoring with a k-nearest-neighbour (kNN) classifier on TF-IDF cosine similarity.

Spark draws a bounded sample, computes term weights, builds the index blocks and runs leave-one-out prediction.
Only the finished blocks and the vocabulary are collected to the driver, then broadcast for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    lit,
    ntile,
    octet_length,
    row_number,
    sha2,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from nearkin.llm.arrays import list_array, lists_by_row, struct_array
from nearkin.llm.batches import Columns, Lexicon, with_batch_columns, broadcast
from nearkin.llm.block_max import BLOCK_SIZE, BlockMaxIndex, Postings, SparseRows
from nearkin.llm.fitting import bounded_sample, fit_logistic, sigmoid
from nearkin.llm.near_copies import group_near_duplicates
from nearkin.llm.term_weights import (
    BATCH_BYTES,
    NEGLIGIBLE_WEIGHT,
    build_form_lexicon,
    sum_by_class,
    count_forms,
    compute_idf,
    compute_label_weights,
    tf_idf,
    with_term_counts,
)
from nearkin.llm.workspace import workspace
from nearkin.plans.scratch import materialize

# Smoothing term: a neighbour's vote has weight 1 / (cosine distance + MIN_SIMILARITY) ** 2.
MIN_SIMILARITY = 0.05
# Examples are bucketed into this many bands by their last dimension's value, to tighten the index's score bounds.
BANDS = 16
SCORES_SCHEMA = "score double, evidence array<struct<doc_id long, cosine double, toxic_share double>>"
BLOCKS_SCHEMA = "block long, n_vectors long, terms array<int>, bounds array<int>, rows array<smallint>, values array<float>"
VOTES_SCHEMA = "number int, clean double, toxic double"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The first two limit the sample size and are split evenly between the two classes.

    Attributes:
        max_examples: Maximum number of labelled documents to train on.
        max_bytes: Maximum total size of their text, which is never truncated. The model is about three times this size.
        min_lift: Minimum ratio of a marker term's density in toxic examples to its density in clean ones.
        neighbours: Number of nearest neighbours that vote.
    """

    max_examples: int = 20_000
    max_bytes: int = 12 << 20
    min_lift: float = 16.0
    neighbours: int = 15


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN index of labelled examples. Identical vectors share one entry, which votes with their toxic share.

    Attributes:
        lexicon: The words and prefixes, one per dimension. An extra final dimension covers all words.
        weights, idf: Each dimension's weight and inverse document frequency.
        doc_ids, shares: Each entry's smallest document id and the share of its examples that are toxic.
        prior: The share of toxic documents, used as the fallback when no neighbour votes.
        slope, bias: The logistic calibration parameters that map votes to scores.
    """

    lexicon: Lexicon
    weights: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    neighbours: int
    doc_ids: np.ndarray
    shares: np.ndarray
    prior: float
    slope: float = 8.0
    bias: float = -4.0

    @property
    def forms(self) -> pa.Array:
        """The words and prefixes, in dimension order."""
        return self.lexicon.words

    @property
    def markers(self) -> pa.Array:
        """The words and prefixes that have the full weight of 1."""
        return self.forms.filter(self.weights[:-1] == 1)

    def score(self, column: pa.Array) -> Columns:
        """Return the ``score`` of each text in a batch, with the voting neighbours as ``evidence``."""
        queries, inverse = tf_idf(
            count_forms(column, self.lexicon), self.weights * self.idf
        ).distinct()
        hits, cosines = (
            result[inverse] for result in self.index.search(queries, self.neighbours)
        )
        votes = _weighted_vote(
            np.append(self.shares, np.nan)[hits], cosines, self.prior
        )
        rows = np.nonzero(hits >= 0)[0]
        entry_ids = hits[hits >= 0]
        evidence = struct_array(
            doc_id=self.doc_ids[entry_ids],
            cosine=cosines[hits >= 0],
            toxic_share=self.shares[entry_ids],
        )
        return {
            "score": sigmoid(self.slope * votes + self.bias),
            "evidence": lists_by_row(evidence, rows, len(column)),
        }


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks by ``doc_id`` as ``toxic`` (1) or clean (0).

    Training examples come from :func:`sample_labelled_texts`, and each of their words is a dimension. All
    near-duplicates are retained, but each group counts once in the weights, prior, votes and calibration. Document
    frequencies are computed over all documents. Scores are calibrated on leave-one-out votes for the training
    examples.

    Rows with a null id or label are skipped, and a document with both labels is an example of each class.
    If only one class is present, every text scores near that label; with no examples, it scores near 0.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), "text")
    with workspace(spark):
        sample = materialize(sample_labelled_texts(texts, labels, settings))
        lexicon = build_form_lexicon(sample)
        lexicon_bc = broadcast(spark, lexicon)
        examples = materialize(
            _with_near_duplicate_groups(
                with_term_counts(sample, lexicon_bc), len(lexicon) + 1
            )
        )
        weights = compute_label_weights(examples, len(lexicon), settings.min_lift)
        idf = compute_idf(texts, lexicon_bc)
        lexicon_bc.unpersist()

        entries = materialize(_build_index_entries(examples, weights * idf))
        metadata = (
            entries.select("number", "doc_id", "group", "masses")
            .toArrow()
            .sort_by("number")
        )
        index = BlockMaxIndex(_blocks(entries), len(idf), metadata["group"].to_numpy())
        class_weights = _extract_class_weights(metadata)
        doc_ids = metadata["doc_id"].to_numpy()
        prior = class_weights[:, 1].sum() / max(class_weights.sum(), 1)
        model = ToxicityModel(
            lexicon,
            weights,
            idf,
            index,
            settings.neighbours,
            doc_ids,
            _toxic_share(class_weights),
            prior,
        )
        return (
            _calibrate_model(model, entries, class_weights) if 0 < prior < 1 else model
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic based only on its words. Requires no shuffle.

    ``evidence`` lists the voting neighbours, nearest first, with their ``cosine`` and ``toxic_share``.
    Ties are broken by a fixed example order, and only the nearest member of a near-duplicate group votes. A text
    that is null or has no words has no evidence and is scored from the prior. All input rows and columns
    are preserved.
    """
    model_bc = broadcast(documents.sparkSession, model)
    return with_batch_columns(
        documents,
        lambda column: model_bc.value.score(column),
        SCORES_SCHEMA,
        batch_bytes=BATCH_BYTES,
    )


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample whole labelled texts within the configured limits, deduplicated by text and label.

    Each class is first sampled by id hash; ``class_weight`` is the number of rows that a sampled row represents.
    Priority sampling (Duffield, Lund and Thorup, 2007) then selects texts in order of length times a hash-based
    uniform draw until the byte budget is used up, so duplicates of a long text cannot crowd out other texts.
    ``length_weight`` is the number of texts of the same length that an example represents.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    row_budget = settings.max_examples // 2
    byte_budget = settings.max_bytes // 2
    clean, toxic = (
        bounded_sample(valid_labels.filter(col("toxic") == label), row_budget)
        for label in (0, 1)
    )
    class_weights = valid_labels.groupBy("toxic").agg(
        greatest(count("*") / row_budget, lit(1.0)).alias("class_weight")
    )
    labelled = texts.fillna("", ["text"]).join(
        F.broadcast(clean.unionByName(toxic)), "doc_id"
    )
    labelled = labelled.withColumns(
        {"digest": sha2("text", 256), "size": octet_length("text")}
    )
    labelled = materialize(labelled.filter(col("size") <= byte_budget))

    class_window = Window.partitionBy("toxic")
    uniform_draw = xxhash64("digest") / 2.0**64 + 0.5
    ranked = labelled.groupBy("toxic", "digest", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    ranked = ranked.withColumn("rank", col("size") * uniform_draw)
    ranked = ranked.withColumn(
        "fits",
        F.sum("size").over(class_window.orderBy("rank", "digest")) <= byte_budget,
    )
    cutoff_rank = F.min(when(~col("fits"), col("rank"))).over(class_window)
    weighted = ranked.withColumn(
        "length_weight", greatest(try_divide("size", cutoff_rank), lit(1.0))
    )
    examples = labelled.join(
        F.broadcast(weighted.filter("fits")), ["toxic", "digest", "size", "doc_id"]
    ).distinct()
    return examples.join(F.broadcast(class_weights), "toxic").drop(
        "digest", "size", "rank", "fits"
    )


def _with_near_duplicate_groups(examples: DataFrame, n_terms: int) -> DataFrame:
    """Add each example's near-duplicate ``group`` within its class, and its ``portion`` (1 / group size)."""

    def assign_groups(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        groups = group_near_duplicates(
            SparseRows.from_lists(table["terms"], table["counts"]), n_terms
        )
        table = table.append_column(
            "group", pa.array(2 * groups + table["toxic"].to_numpy())
        )
        return table.append_column("portion", pa.array(1 / np.bincount(groups)[groups]))

    keyed = examples.withColumn("order", xxhash64("doc_id", "terms", "counts"))
    schema = _extend_schema(keyed, "group long, portion double")
    return keyed.groupBy("toxic").applyInArrow(assign_groups, schema).drop("order")


def _build_index_entries(examples: DataFrame, term_weights: np.ndarray) -> DataFrame:
    """Return one row per distinct vector, with its index ``number`` and total clean and toxic weights (``masses``).

    ``units`` holds the weight of a single text of each class. Near-duplicate groups get no length weight, because
    some member of the group would have been sampled anyway.
    """

    def add_tf_idf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = tf_idf(
                SparseRows.from_lists(batch["terms"], batch["counts"]), term_weights
            )
            yield batch.append_column(
                "values", list_array(vectors.values, vectors.bounds)
            )

    vectors = examples.mapInArrow(
        add_tf_idf, _extend_schema(examples, "values array<float>")
    )
    sample_weight = expr("class_weight * if(portion = 1, length_weight, 1)")
    unit_weights = (
        F.max(when(col("toxic") == label, sample_weight).otherwise(0.0))
        for label in (0, 1)
    )
    entries = vectors.groupBy("terms", "values").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("group").alias("group"),
        sum_by_class(sample_weight * col("portion")).alias("masses"),
        array(*unit_weights).alias("units"),
    )
    band = ntile(BANDS).over(
        Window.orderBy(try_element_at("values", lit(-1)), "terms", "values")
    )
    entry_id = row_number().over(Window.orderBy("band", "terms", "values")) - 1
    return entries.withColumn("band", band).withColumn("number", entry_id)


def _blocks(entries: DataFrame) -> list[Postings]:
    """Build the posting lists for each block of ``BLOCK_SIZE`` entries on the executors, and collect them in order."""

    def build_postings(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        postings = Postings.of(SparseRows.from_lists(table["terms"], table["values"]))
        arrays = {
            "terms": postings.terms,
            "bounds": postings.bounds,
            "rows": postings.rows.astype(np.int16),
            "values": postings.values,
        }
        return pa.Table.from_pylist(
            [{"block": key[0].as_py(), "n_vectors": len(table), **arrays}]
        )

    block_entries = entries.selectExpr(
        f"number div {BLOCK_SIZE} AS block", "number", "terms", "values"
    )
    block_ids, sizes, *arrays = (
        block_entries.groupBy("block")
        .applyInArrow(build_postings, BLOCKS_SCHEMA)
        .toArrow()
        .columns
    )
    order = block_ids.to_numpy().argsort()
    return [
        Postings(
            sizes[row].as_py(), *(column[row].values.to_numpy() for column in arrays)
        )
        for row in order
    ]


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def _extract_class_weights(table: pa.Table, name: str = "masses") -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy().reshape(-1, 2)


def _toxic_share(class_weights: np.ndarray) -> np.ndarray:
    """Return the toxic share of each (clean, toxic) weight pair, or NaN if the total weight is negligible."""
    totals = class_weights.sum(axis=1)
    return class_weights[:, 1] / np.where(totals > NEGLIGIBLE_WEIGHT, totals, np.nan)


def _weighted_vote(shares: np.ndarray, cosines: np.ndarray, prior: float) -> np.ndarray:
    """Return each row's inverse-distance-weighted mean share, ignoring NaNs and adding the prior with weight 1."""
    weights = np.where(np.isnan(shares), 0, (1 + MIN_SIMILARITY - cosines) ** -2)
    return (np.nansum(weights * shares, axis=1) + prior) / (weights.sum(axis=1) + 1)


def _leave_one_out_votes(model: ToxicityModel, entries: pa.Table) -> pa.Table:
    """Compute two votes per entry: leaving out one of its clean texts, and leaving out one of its toxic texts."""
    vectors = SparseRows.from_lists(entries["terms"], entries["values"])
    entry_ids = entries["number"].to_numpy()
    (hits, cosines), votes = model.index.search(vectors, model.neighbours + 1), {
        "number": entry_ids
    }
    for name, one_hot in zip(("clean", "toxic"), np.eye(2), strict=True):
        adjusted_shares = _toxic_share(
            np.maximum(
                _extract_class_weights(entries)
                - one_hot * _extract_class_weights(entries, "units"),
                0,
            )
        )
        shares = np.where(
            hits == entry_ids[:, None],
            adjusted_shares[:, None],
            np.append(model.shares, np.nan)[hits],
        )
        shares[np.cumsum(~np.isnan(shares), axis=1) > model.neighbours] = np.nan
        votes[name] = _weighted_vote(shares, cosines, model.prior)
    return pa.table(votes)


def _calibrate_model(
    model: ToxicityModel, entries: DataFrame, class_weights: np.ndarray
) -> ToxicityModel:
    """Calibrate the model by Platt scaling on the leave-one-out votes (Platt, 1999)."""
    model_bc = broadcast(entries.sparkSession, model)
    blocks = entries.groupBy(expr(f"number div {BLOCK_SIZE}"))
    votes = (
        blocks.applyInArrow(
            lambda block: _leave_one_out_votes(model_bc.value, block), VOTES_SCHEMA
        )
        .toArrow()
        .sort_by("number")
    )
    model_bc.unpersist()
    rows = np.arange(2 * len(votes))
    features = (
        rows,
        np.zeros_like(rows),
        np.concatenate([votes["clean"], votes["toxic"]]),
    )
    (slope,), bias = fit_logistic(
        features, np.repeat([0.0, 1.0], len(votes)), 1, 0.01, class_weights.T.ravel()
    )
    return replace(model, slope=slope, bias=bias) if slope > 0 else model
