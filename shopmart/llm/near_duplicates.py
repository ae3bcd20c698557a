"""Cluster exact and near-duplicate documents with MinHash LSH.

1. Documents with identical shingle sets are represented by the one with the lowest `doc_id`.
2. Documents whose MinHash signatures match in any band become candidates.
3. Candidate signatures are compared batch by batch, and a pair is pruned as soon as the posterior
   probability that it is similar is negligible. The remaining pairs form candidate clusters.
4. Full shingle sets are computed and shuffled only for documents in a candidate cluster, once for
   all bands. Every edge is verified against those sets.
"""

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    row_number,
    struct,
    xxhash64,
)

from shopmart.llm.arrays import lengths_to_offsets
from shopmart.llm.corpus import drop_null_ids, select_texts, exclude_docs
from shopmart.llm.linking import link_groups
from shopmart.llm.minhash import SIGNATURE_TYPE, MinHash
from shopmart.llm.tasks import Columns, to_binary_array, map_blocks
from shopmart.operators.joins import join_dimensions, matching, bloom_prefilter
from shopmart.sources.scratch import Scratch, freeing_shuffles, materialize

BLOCK_DOCS = 512
# When sizing blocks, a long document counts as one document per this many shingles.
SHINGLES_PER_DOC = 4096


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Cluster near duplicates and return each document's `n_shingles`, `component_id` and `kept`.

    Words are split on ASCII whitespace and ASCII letters are lowercased. Each cluster is a
    connected component of the similarity graph, identified by its lowest `doc_id`, which is the
    document marked `kept`. Texts without words match nothing. Rows with a null `doc_id` are
    dropped, and duplicate rows get identical results. `block_docs` limits memory per task and does
    not affect the output.
    """
    spark = docs.sparkSession
    texts = drop_null_ids(select_texts(docs))
    with freeing_shuffles(spark), Scratch(spark, "minhash") as scratch:
        sketches = scratch.store(_compute_sketches(texts, minhash, with_shingles=False))
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest", "signature")
        unique_docs = scratch.store(by_digest.agg(F.min("doc_id").alias("doc_id")))
        signatures = unique_docs.select("doc_id", "signature")
        candidates = _build_lsh_buckets(signatures, minhash, scratch)
        signatures = bloom_prefilter(signatures, candidates.select("doc_id"))
        load_sketches = partial(_compute_full_sketches, texts=texts, minhash=minhash)
        candidate_edges = link_groups(
            candidates, signatures, minhash, block_docs, load_sketches
        )
        verified_edges = _verify_candidates(
            candidate_edges, texts, minhash, block_docs, scratch
        )
        labels = unique_docs.join(
            verified_edges.toDF("doc_id", "parent"), "doc_id", "left"
        ).select("digest", coalesce("parent", "doc_id").alias("component_id"))
        labeled = join_dimensions(
            sketches.drop("signature"), "doc_id", {"digest": labels}
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        return materialize(
            labeled.withColumn("kept", col("doc_id") == col("component_id"))
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate `docs` to one row per component, even if the kept `doc_id` has several rows."""
    components = near_duplicates(docs, minhash)
    counts = components.filter("kept").groupBy("doc_id").count()
    duplicate_ids = materialize(counts.filter("count > 1").select("doc_id"))
    unique = exclude_docs(
        docs, components.filter("NOT kept").select("doc_id").union(duplicate_ids)
    )
    if duplicate_ids.isEmpty():
        return unique
    duplicates = matching(
        docs.select("doc_id", struct("*").alias("row")), duplicate_ids
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return unique.union(
        duplicates.withColumn("number", row_num).filter("number = 1").select("row.*")
    )


def _build_lsh_buckets(
    signatures: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Return the members of LSH buckets with two or more documents, merging identical buckets."""
    band_bytes = minhash.band_rows * SIGNATURE_TYPE.itemsize
    band_keys = [
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(minhash.bands)
    ]
    banded = signatures.selectExpr(
        "doc_id", f"explode(array({', '.join(band_keys)})) AS bucket"
    )
    buckets = (
        banded.groupBy("bucket")
        .agg(count("*").alias("size"), bit_xor(xxhash64("doc_id")).alias("group"))
        .filter("size > 1")
        .drop("size")
    )
    members = join_dimensions(
        banded, "doc_id", {"bucket": scratch.store(buckets)}, "inner"
    )
    return scratch.store(
        members.select("group", "doc_id", lit(1).alias("weight")).distinct()
    )


def _verify_candidates(
    edges: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_docs: int,
    scratch: Scratch,
) -> DataFrame:
    """Recompute the edges within each candidate cluster using full shingle sets."""
    endpoints = explode(array("node", "parent")).alias("doc_id")
    members = scratch.store(
        edges.select(col("parent").alias("group"), endpoints).distinct()
    )
    sketches = scratch.store(
        _compute_full_sketches(members.select("doc_id"), texts, minhash)
    )
    weights = sketches.select(
        "doc_id", ceil(col("n_shingles") / SHINGLES_PER_DOC).alias("weight")
    )
    members = members.join(weights, "doc_id")
    sketches = sketches.drop("n_shingles")
    return link_groups(
        members, sketches, minhash, block_docs, partial(matching, sketches)
    )


def _compute_full_sketches(
    ids: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    return _compute_sketches(matching(texts, ids), minhash, with_shingles=True).drop(
        "digest"
    )


def _compute_sketches(
    texts: DataFrame, minhash: MinHash, with_shingles: bool
) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest string, signature binary"
    schema += ", shingles binary" if with_shingles else ""
    sketch_fn = partial(_sketch_block, minhash=minhash, with_shingles=with_shingles)
    return map_blocks(texts, sketch_fn, schema, size=1 << 19)


def _sketch_block(
    block: pa.RecordBatch, minhash: MinHash, with_shingles: bool
) -> Columns:
    sets = minhash.shingle_sets(block["text"])
    sizes = [len(shingles) for shingles in sets]
    columns = {
        "doc_id": block["doc_id"],
        "n_shingles": sizes,
        "digest": [blake2b(shingles, digest_size=16).hexdigest() for shingles in sets],
        "signature": [row.tobytes() for row in minhash.signatures(sets)],
    }
    if with_shingles:
        columns["shingles"] = to_binary_array(
            lengths_to_offsets(sizes), np.concatenate(sets)
        )
    return columns
