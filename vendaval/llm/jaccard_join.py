"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated before the join, keeping the lowest id. `shingles.neighbourhoods` provides the
initial regions, and `voronoi.VoronoiJoin` finds all similar pairs within them.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.llm.columns import broadcast_if_small, exclude_ids
from vendaval.llm.shingles import neighbourhoods, shingle_sets, compute_shingle_stats
from vendaval.llm.voronoi import LOAD_PER_SET, VoronoiJoin
from vendaval.llm.workers import distribute_library
from vendaval.operators.components import connected_components
from vendaval.operators.keyed import lookup_join
from vendaval.session import materialize, materialize_steps


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    text: str = "text",
    doc_id: str = "doc_id",
    **join_options: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Each text becomes a set of 64-bit hashes of its ``width``-word shingles, with ASCII letters lowercased. A shorter
    text yields one shingle. Two rows are linked if their Jaccard similarity is at least ``similarity``, and each
    connected component is identified by its lowest id. Null and blank texts have no shingles and, like rows with a null
    id, are never linked. Rows with duplicate ids count as separate documents. ``join_options`` is passed to `VoronoiJoin`.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError("width must be positive, and similarity above 0 and at most 1")
    voronoi_join = VoronoiJoin(
        Fraction(similarity).limit_denominator(10**6), **join_options
    )
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")
    )
    distribute_library(docs.sparkSession)
    return materialize_steps(
        docs.sparkSession,
        lambda: _compute_components(texts, width, voronoi_join),
        "components",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the document with the lowest id in each component. Rows sharing an id are all kept if any of them is."""
    components = jaccard_components(docs, width, similarity, text, doc_id)
    duplicate_flags = components.groupBy("doc_id").agg(
        F.every(F.col("doc_id") != F.col("component_id")).alias("surplus")
    )
    return exclude_ids(docs, doc_id, duplicate_flags.where("surplus").select("doc_id"))


def _compute_components(
    texts: DataFrame, width: int, voronoi_join: VoronoiJoin
) -> DataFrame:
    shingle_stats = compute_shingle_stats(texts, width)
    distinct_sets = shingle_stats.documents.where("digest IS NOT NULL").groupBy(
        "digest", "size"
    )
    distinct_sets = materialize(
        distinct_sets.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        ),
        "sets",
    )
    members = materialize(
        neighbourhoods(
            texts, shingle_stats, distinct_sets, width, voronoi_join.similarity
        ),
        "neighbourhoods",
    )
    links = materialize(
        voronoi_join.links(_first_regions(texts, members, width)), "links"
    )

    node = F.struct("doc_id", "digest").alias("node")
    root = F.struct(
        F.col("root_id").alias("doc_id"), F.col("root_digest").alias("digest")
    ).alias("root")
    roots = connected_components(links.select(node, root), "node", "root")
    roots = roots.select("node.digest", F.col("root.doc_id").alias("root_id"))
    degrees = links.groupBy("digest").agg(F.sum("links").alias("links"))
    component_lookup = distinct_sets.join(roots, "digest", "left").join(
        degrees, "digest", "left"
    )
    component_lookup = component_lookup.select(
        "digest",
        F.coalesce("root_id", "doc_id").alias("lowest"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    return lookup_join(shingle_stats.documents, component_lookup, "digest").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("lowest", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )


def _first_regions(texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Return neighbourhoods of two or more sets, with shingles. Each pair is counted only in its first shared region."""
    region_stats = members.groupBy("leader").agg(
        F.count("*").alias("sets"), F.sum(F.col("size") + LOAD_PER_SET).alias("load")
    )
    members_by_set = lookup_join(
        members, region_stats.where("sets > 1"), "leader", "inner"
    ).groupBy("doc_id", "digest", "copies")
    sorted_regions = F.sort_array(F.collect_list(F.struct("leader", "load"))).alias(
        "places"
    )
    candidates = materialize(members_by_set.agg(sorted_regions), "wanted")
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id"), candidates.count()),
        "doc_id",
        "left_semi",
    )
    candidate_sets = (
        shingle_sets(candidate_texts, width)
        .dropDuplicates(["doc_id", "digest"])
        .join(candidates, ["doc_id", "digest"])
    )
    return candidate_sets.select(
        "*", F.posexplode("places").alias("earlier", "place")
    ).select(
        F.col("place.leader").alias("region"),
        "place.load",
        "doc_id",
        "digest",
        "copies",
        "shingles",
        F.slice("places.leader", 1, F.col("earlier")).alias("marks"),
    )
