"""Near-duplicate documents by Jaccard similarity of word shingles: an exact, size-aware join.

Two documents link when their shingle sets' Jaccard similarity reaches a
threshold; the result names each document's component of linked documents.

1. **Equal sets** become one class; only its first document goes on, so copies
   cost nothing more.
2. **Lonely documents** leave.  A linked document shares most of its shingles
   with one other document.  A sample of the shingles, drawn by hash, shows
   which are found nowhere else; too many of those rule out any link.
3. **Near copies.**  The rest is ordered from the rarest shingle to the most
   frequent; linked sets share at least two of the first few.  All documents
   listed under such a shingle are compared with one, the least peculiar.  That
   joins large groups of near copies in linear time.
4. **Candidates.**  Shingles whose documents are now all in one component have
   nothing more to tell.  Of the others, small sets enumerate all pairs, which few
   sets share; large sets, which would have too many pairs, scan the documents
   listed under each single shingle.  The boundary between small and large is
   where the two costs, summed over all documents, are least.
5. **Links.**  Under each key, documents are again compared with one first.
   Only those still in different components are then compared pair by pair.

Every comparison is exact.  Counts combine before each shuffle, and no list of
documents is gathered in one row or on the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.word_codes import mixed, shingle_sets
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.session import scratch_dir


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def summarize(docs: DataFrame, width: int, sample_share: float) -> DataFrame:
    """``doc_id``, set size, a key of the whole set and the hash-drawn sample of each document."""
    limit = np.uint64(min(sample_share, 1.0) * (2**64 - 2048))

    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "set_key": [set_key(s) for s in sets],
                "sample": [s[mixed(s * np.uint64(0xD6E8FEB86659FD93)) <= limit].view(np.int64) for s in sets],
            })

    return materialized(docs.select("doc_id", "text").mapInPandas(summary, "doc_id long, n_shingles long, set_key binary, sample array<long>"), "shingle-samples")


def linkable(classes: DataFrame, percent: int) -> DataFrame:
    """Classes that may have a link: at most the allowed part of their shingles is found in no other class."""
    held = classes.select("rep", F.explode("sample").alias("shingle")).groupBy("shingle").agg(F.min("rep").alias("rep"), F.max("rep").alias("other"))
    alone = held.where("rep = other").groupBy("rep").agg(F.count(F.lit(1)).alias("alone"))
    return classes.drop("sample").join(alone, "rep", "left").where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n")).drop("alone")


def shingles_of(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """The whole shingle set of each class, from its first document."""

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            rows = pd.DataFrame({"rep": batch["rep"], "n": batch["n"], "shingles": [s.view(np.int64) for s in sets]})
            yield rows[[set_key(s) == k for s, k in zip(sets, batch["set_key"], strict=True)]]

    # Texts stay where they are as long as the (few) remaining classes fit every task.
    wanted, _ = broadcast_if_small(classes.select("rep", "n", "set_key"))
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(wanted, "rep")
    return materialized(texts.mapInPandas(whole_sets, "rep long, n long, shingles array<long>"), "shingle-sets")


def rarest_first(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's leading shared shingles, rarest first, with their document counts.

    ``peculiar`` counts the set's shingles that no other set has.  They would
    lead the order but can't be shared, so only what they leave of the leading part is kept.
    """
    each = sets.select("rep", "n", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"), F.min("rep").alias("_a"), F.max("rep").alias("_b")).where("_a < _b").drop("_a", "_b")
    ranked = each.join(shared, "shingle").groupBy("rep", "n").agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("shared"))
    peculiar = F.col("n") - F.size("shared")
    single = (F.floor((100 - percent) * F.col("n") / 100) + 1 - peculiar).cast("int")
    ranked = ranked.withColumn("peculiar", peculiar).withColumn("single", single).where("single > 0")
    return ranked.withColumn("shared", F.slice("shared", 1, F.col("single") + 1)).drop("single")


def size_boundary(leading: DataFrame) -> float:
    """The set size from which scanning lists is cheaper than enumerating pairs, over all sets."""
    band = F.floor(4 * F.log2("n"))
    pairs = F.size("shared") * (F.size("shared") - 1) / 2
    scans = F.aggregate("shared", F.lit(0).cast("long"), lambda a, x: a + x["docs"])
    costs = leading.groupBy(band.alias("band")).agg(F.sum(pairs).alias("pairs"), F.sum(scans).alias("scans")).orderBy("band").collect()
    options = [c["band"] for c in costs] + ([costs[-1]["band"] + 1] if costs else [0])
    best = min(options, key=lambda b: sum(c["pairs"] for c in costs if c["band"] < b) + sum(c["scans"] for c in costs if c["band"] >= b))
    return 2.0 ** (best / 4)


def pair_key(a: Column, b: Column) -> Column:
    return F.xxhash64(F.least(a, b), F.greatest(a, b))


def single_listings(leading: DataFrame) -> DataFrame:
    """Documents by each of their leading shingles."""
    return leading.select("rep", "n", "peculiar", "component", F.lit(False).alias("paired"), F.lit(True).alias("open"), F.explode(F.transform("shared", lambda x: x["shingle"])).alias("key"))


def listings(leading: DataFrame, boundary: float, percent: int) -> DataFrame:
    """Documents by key.  Under a pair of shingles all may link; under one shingle, a large set must be involved."""
    at = lambda x: x["shingle"]
    pairs = F.flatten(F.transform("shared", lambda x, i: F.transform(F.slice("shared", i + 2, F.size("shared")), lambda y: pair_key(at(x), at(y)))))
    small = leading.where(F.col("n") < boundary).select("rep", "n", "peculiar", "component", F.lit(True).alias("paired"), F.lit(True).alias("open"), F.explode(pairs).alias("key"))
    large = single_listings(leading.where(F.col("n") >= boundary * percent / 100)).withColumn("open", F.col("n") >= boundary)
    return small.unionByName(large)


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and shared parts of two sets leave room for a link."""
    n = lambda x: F.col(f"{x}.n")
    most = F.least(n(a) - F.col(f"{a}.peculiar"), n(b) - F.col(f"{b}.peculiar"))
    return 100 * most >= percent * (n(a) + n(b) - most)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose similarity reaches the threshold."""
    side = lambda name: sets.select(F.col("rep").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    compared = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", common)
    return compared.where(100 * F.col("common") >= percent * (F.size("a_set") + F.size("b_set") - F.col("common"))).select("a", "b")


def ordered(x: str, y: str) -> list[Column]:
    return [F.least(f"{x}.rep", f"{y}.rep").alias("a"), F.greatest(f"{x}.rep", f"{y}.rep").alias("b")]


def divided_keys(listed: DataFrame) -> DataFrame:
    """The keys whose documents are not yet all in one component."""
    return listed.groupBy("key").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b").select("key")


def hub_links(listed: DataFrame, sets: DataFrame, percent: int, least_keys: int) -> DataFrame:
    """Links between documents and the least peculiar one under ``least_keys`` or more of their keys."""
    best = F.min(F.struct((~F.col("open")).alias("closed"), "peculiar", "rep", "n", "component"))
    hubs = listed.groupBy("key").agg(best.alias("hub"), F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b AND NOT hub.closed").select("key", "hub.*")
    to_hub = listed.alias("x").join(hubs.alias("h"), F.col("x.key") == F.col("h.key")).where((F.col("x.component") != F.col("h.component")) & may_link("x", "h", percent))
    pairs = to_hub.groupBy(*ordered("x", "h")).agg(F.count(F.lit(1)).alias("keys")).where(F.col("keys") >= least_keys)
    return materialized(verified(pairs.select("a", "b"), sets, percent), "hub-links")


def with_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the component of each ``rep`` under ``links``."""
    found = connected_components(links).select(F.col("id").alias("rep"), F.col("component_id").alias("_found"))
    return rows.drop("component").join(found, "rep", "left").withColumn("component", F.coalesce("_found", "rep")).drop("_found")


def still_divided(leading: DataFrame) -> DataFrame:
    """``leading`` with only the shingles that documents of different components have among their leading ones."""
    each = leading.select("rep", "n", "peculiar", "component", F.explode("shared").alias("x")).withColumn("key", F.col("x.shingle"))
    left = each.join(divided_keys(each), "key", "left_semi")
    return left.groupBy("rep", "n", "peculiar", "component").agg(F.sort_array(F.collect_list("x")).alias("shared"))


def link_classes(sets: DataFrame, percent: int) -> DataFrame:
    """Components (``id``, ``component_id``) of the classes that have a link."""
    leading = materialized(rarest_first(sets, percent).withColumn("component", F.col("rep")), "leading-shingles")
    early_links = hub_links(single_listings(leading), sets, percent, least_keys=2)

    # Sets in different components can only share shingles whose lists are still divided.
    leading = materialized(still_divided(with_components(leading, early_links)), "divided-shingles")
    listed = materialized(listings(leading, size_boundary(leading), percent), "shingle-lists")
    links = early_links.unionByName(hub_links(listed, sets, percent, least_keys=1))

    members = with_components(listed, links)
    apart = members.join(divided_keys(members), "key", "left_semi").join(leading.select("rep", F.transform("shared", lambda x: x["shingle"]).alias("leads")), "rep")
    # A pair may meet under many keys; it counts under the one made of its rarest common shingles.
    common = F.array_intersect("x.leads", "y.leads")
    first_key = F.when(F.col("x.paired"), pair_key(F.get(common, 0), F.get(common, 1))).otherwise(F.get(common, 0))
    across = apart.alias("x").join(
        apart.alias("y"),
        (F.col("x.key") == F.col("y.key")) & (F.col("x.paired") == F.col("y.paired")) & (F.col("x.component") < F.col("y.component"))
        & (F.col("x.open") | F.col("y.open")) & may_link("x", "y", percent) & (F.col("x.key") == first_key),
    )
    return connected_components(links.unionByName(verified(across.select(*ordered("x", "y")).distinct(), sets, percent)))


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents (``doc_id``, ``text``) whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of non-blank characters with A-Z lower-cased.  A shorter
    text has one shingle, all its words; null, empty and blank texts have none
    and link with nothing, nor do rows without an id.  Rows that share an id
    count as one document.  Other columns are ignored.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links (its own without any).
    """
    # A sample of this share tells lonely documents apart if over half of their shingles are their own.
    summary = summarize(docs, width, 2 * (100 - percent) / 100)
    filled = summary.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    smallest = percent / (100 - percent) if percent < 100 else float("inf")  # smaller sets only link with equal ones
    firsts = filled.join(classes, "set_key").where((F.col("doc_id") == F.col("rep")) & (F.col("n_shingles") >= smallest - 1e-9)).select("rep", F.col("n_shingles").alias("n"), "set_key", "sample")
    sets = shingles_of(docs, materialized(linkable(firsts, percent), "linkable-classes"), width)
    components = link_classes(sets, percent)

    by_class = classes.join(components, F.col("rep") == F.col("id"), "left").select("set_key", F.coalesce("component_id", "rep").alias("component_id"))
    rows = summary.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key"))
    return rows.join(by_class, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
