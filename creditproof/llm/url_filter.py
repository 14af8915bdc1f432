"""URL filtering with allow/block rules that executors look up in sorted, memory-mapped digest arrays."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    left,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from creditproof.llm.corpus import XXHASH_SEED, url_host, url_path
from creditproof.operators.joins import salted_join
from creditproof.sources.workspace import write_temp_table, shared_folder, write_file

VERDICTS = ("allow", "block")

# Maximum number of labels in a valid domain name.
_MAX_HOST_LABELS = 127
_ENTRY_OVERHEAD_BYTES = 32


class DigestArray:
    """A memory-mapped, zero-copy Arrow file of entries sorted by their 64-bit ``key``.

    Workers on the same machine share its memory pages, and only the pages that lookups access are read.
    """

    def __init__(self, path: str) -> None:
        self._entries = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = self._entries["key"].to_numpy()

    def find(self, keys: np.ndarray, names: pa.Array) -> Iterator[tuple[int, dict]]:
        """Yield the input position and the stored entry for each of ``names`` found in the array.

        Entries are located by binary search on the key, then compared by name to rule out hash collisions.
        Keys outside the array's range are skipped, so each key is searched once regardless of the shard count.
        """
        in_range = np.flatnonzero((self._keys[0] <= keys) & (keys <= self._keys[-1]))
        cursors, ends = (
            self._keys.searchsorted(keys[in_range], side) for side in ("left", "right")
        )
        while (active := np.flatnonzero(cursors < ends)).size:
            entries = self._entries.take(cursors[active])
            positions = in_range[active]
            is_match = pc.equal(entries["name"], names.take(positions))
            yield from zip(
                pc.filter(positions, is_match).to_pylist(),
                entries.filter(is_match).to_pylist(),
            )
            cursors[active] += 1


@dataclass(frozen=True)
class RuleList:
    """Compiled rules: the ``entries`` table and its digest array ``files`` (None if too large to distribute)."""

    entries: DataFrame
    files: Sequence[str] | None


def compile_rules(
    rules: DataFrame, shard_bytes: int = 32 * 2**20, max_shipped_bytes: int = 2**30
) -> RuleList:
    """Compile ``(rule, verdict)`` rows into digest arrays and distribute them to the executors.

    A rule is a host and a path, such as ``example.org/ads/``. Each host also gets an entry listing the path
    lengths of its rules. Entries are sorted once and range-partitioned by key into arrays of about
    ``shard_bytes``. Arrays are built one at a time and stored on the executors' disks. A rule list larger than
    ``max_shipped_bytes`` is not distributed; it is kept as a table and joined to the URLs instead.

    Null rules are skipped, and ``block`` takes precedence when a rule has both verdicts. Raises ``ValueError``
    for a verdict other than ``allow`` or ``block``.
    """
    spark = rules.sparkSession
    rules = rules.filter(col("rule").isNotNull())
    if not rules.filter(
        col("verdict").isNull() | ~col("verdict").isin(*VERDICTS)
    ).isEmpty():
        raise ValueError(f"Every rule needs one of the verdicts {VERDICTS}")
    url = concat(lit("://"), "rule")
    host, path = url_host(url), url_path(url)
    raw_entries = rules.select(concat(host, path).alias("name"), "verdict").unionByName(
        rules.select(host.alias("name"), F.length(path).alias("path_length")),
        allowMissingColumns=True,
    )
    merged = raw_entries.groupBy("name").agg(
        F.max("verdict").alias("verdict"), collect_set("path_length").alias("paths")
    )
    entries = write_temp_table(
        merged.withColumn("key", xxhash64("name")).orderBy("key")
    )
    n_bytes = (
        entries.agg(F.sum(octet_length("name") + _ENTRY_OVERHEAD_BYTES)).first()[0] or 1
    )
    if n_bytes > max_shipped_bytes:
        return RuleList(entries, None)
    n_shards = math.ceil(n_bytes / shard_bytes)
    files = []
    for low, high in pairwise(
        shard * 2**64 // n_shards - 2**63 for shard in range(n_shards + 1)
    ):
        table = (
            entries.filter(col("key").between(low, high - 1)).orderBy("key").toArrow()
        )
        if table.num_rows:
            files.append(f"url-rules-{uuid.uuid4().hex}.arrow")
            spark.sparkContext.addFile(
                write_file(
                    spark,
                    f"{shared_folder(spark)}/{files[-1]}",
                    serialize_entries(table),
                )
            )
    return RuleList(entries, files)


def serialize_entries(entries: pa.Table) -> bytes:
    """Serialize entries to the :class:`DigestArray` file format. They must already be sorted by key."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, entries.schema) as writer:
        writer.write_table(entries.combine_chunks())
    return sink.getvalue().to_pybytes()


def filter_urls(pages: DataFrame, rules: RuleList, default: str = "allow") -> DataFrame:
    """Apply rules from :func:`compile_rules` to each ``(page_id, url)``. Rules shipped as files need no shuffle.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest matching
    rule applies, with ties broken by the longer host. Returns ``page_id``, ``host``, ``path``, ``rule`` and
    ``verdict``. If no rule matches, ``rule`` is null and ``verdict`` is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path. URLs may be of any length. Rows with null or
    duplicate ids are processed normally, empty input returns no rows, and extra columns are ignored.
    """
    parsed = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    evaluated = (
        _join_entries(parsed, rules.entries)
        if rules.files is None
        else _probe_files(parsed, rules.files)
    )
    return evaluated.select(
        *parsed.columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _probe_files(urls: DataFrame, files: Sequence[str]) -> DataFrame:
    """Add each URL's best matching rule as ``winner``, using binary search in the executors' digest arrays."""

    @arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        arrays = [DigestArray(SparkFiles.get(name)) for name in files]
        for hosts, paths in batches:
            best_matches = _find_best_matching_rules(
                arrays, hosts.to_pylist(), paths.to_pylist()
            )
            yield pa.array(
                best_matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
            )

    return urls.withColumn("winner", match_rules("host", "path"))


def _join_entries(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each URL's best matching rule as ``winner`` using two joins, salted because a few domains dominate."""
    indexed_urls = write_temp_table(
        urls.withColumn("row_no", monotonically_increasing_id())
    )
    host = col("host")
    name = col("name")
    length = col("length")
    n_labels = sequence(
        lit(1), least(regexp_count(host, lit(r"\.")) + 1, lit(_MAX_HOST_LABELS))
    )
    suffixes = transform(
        n_labels, lambda n: call_function("substring_index", host, lit("."), -n)
    )
    domains = indexed_urls.select(
        "row_no", "path", explode(array_union(suffixes, F.array(host))).alias("name")
    )

    domain_matches = salted_join(
        domains, entries.select("name", explode("paths").alias("length")), ["name"]
    )
    candidates = domain_matches.filter(length <= F.length("path")).select(
        "row_no",
        F.length(name).alias("host_length"),
        concat(name, left("path", length)).alias("name"),
    )
    rule_matches = salted_join(
        write_temp_table(candidates), entries.select("name", "verdict"), ["name"]
    )
    longest_match = max_by(
        struct(name.alias("rule"), "verdict"), struct(F.length(name), "host_length")
    )
    return indexed_urls.join(
        rule_matches.groupBy("row_no").agg(longest_match.alias("winner")),
        "row_no",
        "left",
    )


def _find_best_matching_rules(
    arrays: list[DigestArray], hosts: list[str], paths: list[str]
) -> list[tuple[str, str] | None]:
    """Find each URL's longest matching rule by looking up its domain suffixes, then their candidate path prefixes."""
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _iter_domain_suffixes(host)
    ]
    candidates = []
    for position, entry in _probe_arrays(arrays, [domain for _, domain in domains]):
        row, domain = domains[position]
        candidates += [
            (row, domain, paths[row][:length])
            for length in entry["paths"]
            if length <= len(paths[row])
        ]
    rule_matches = _probe_arrays(
        arrays, [domain + path for _, domain, path in candidates]
    )
    best_matches = [None] * len(hosts)
    for position, entry in sorted(
        rule_matches, key=lambda hit: (len(hit[1]["name"]), len(candidates[hit[0]][1]))
    ):
        best_matches[candidates[position][0]] = entry["name"], entry["verdict"]
    return best_matches


def _iter_domain_suffixes(host: str) -> Iterator[str]:
    return accumulate(
        reversed(host.rsplit(".", _MAX_HOST_LABELS)),
        lambda domain, label: f"{label}.{domain}",
    )


def _probe_arrays(
    arrays: list[DigestArray], names: list[str]
) -> list[tuple[int, dict]]:
    keys = np.array(
        [xxh64_intdigest(name.encode(), XXHASH_SEED) for name in names], np.uint64
    ).view(np.int64)
    name_array = pa.array(names, pa.string())
    return [hit for array in arrays for hit in array.find(keys, name_array)]
