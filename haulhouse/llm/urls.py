"""URL allowlists and blocklists, stored as a sorted array of 64-bit digests in a memory-mapped file.

Millions of rules use no heap memory, and applying them requires no shuffle. Each digest match is verified against
the stored host and path to rule out hash collisions.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.columns import (
    ascii_lower,
    text_udf,
    sanitize_utf8,
    with_struct_fields,
)
from haulhouse.llm.mapped import (
    MAX_MAPPED_BYTES,
    SERIALIZED_BATCH_SCHEMA,
    MappedFile,
    publish_batches,
    serialize_batch,
)
from haulhouse.llm.ragged import run_start_mask, to_struct_array

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# This character never occurs in a URL host or path, so it safely delimits them in a stored rule.
_SEPARATOR = "#"
_SORTED_RUN_SCHEMA = pa.schema(
    {"digest": pa.int64(), "entry": pa.string(), "is_blocked": pa.bool_()}
)

HashFunction = Callable[[str], int]


class UrlRules(NamedTuple):
    """A published rule set: its file, its hash function, and the rule path lengths for each host depth."""

    file: MappedFile
    hash: HashFunction
    path_lengths: dict[int, list[int]]


def _hash_entries(entries: Iterable[str], hash_of: HashFunction) -> np.ndarray:
    return np.fromiter(map(hash_of, entries), np.uint64).view(np.int64)


def publish_rules(
    rules: DataFrame,
    max_bytes: int = MAX_MAPPED_BYTES,
    hash_of: HashFunction = xxhash.xxh64_intdigest,
) -> UrlRules:
    """Write rules (``host``, ``path``, ``verdict``) to a sorted file in the shared directory and ship it to executors.

    A verdict is ``allow`` or ``block``, and ``block`` takes precedence among duplicates. A null path is treated as
    empty and matches every path. Rules with no host or an invalid verdict are ignored. Every executor keeps a copy
    on local disk, so rule sets larger than ``max_bytes`` are rejected.
    """

    def compute_digests(entries: pa.Array) -> pa.Array:
        return pa.array(_hash_entries(entries.to_pylist(), hash_of))

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (serialize_batch(batch, _SORTED_RUN_SCHEMA) for batch in batches)

    valid_rules = rules.filter(
        F.col("verdict").isin("allow", "block") & (F.col("host") != "")
    ).select(
        ascii_lower(sanitize_utf8("host")).alias("host"),
        sanitize_utf8("path").alias("path"),
        "verdict",
    )
    sorted_runs = (
        valid_rules.groupBy(F.concat_ws(_SEPARATOR, "host", "path").alias("entry"))
        .agg(F.bool_or(F.col("verdict") == "block").alias("is_blocked"))
        .withColumn("digest", text_udf(compute_digests, "long")("entry"))
        .sort("digest")
        .mapInArrow(serialize, SERIALIZED_BATCH_SCHEMA)
    )
    file = publish_batches(sorted_runs, _SORTED_RUN_SCHEMA, max_bytes)
    depth = F.size(F.split("host", r"\."))
    return UrlRules(
        file,
        hash_of,
        dict(valid_rules.groupBy(depth).agg(F.collect_set(F.length("path"))).collect()),
    )


def _candidate_entries(
    host: str, path: str, path_lengths: dict[int, list[int]]
) -> list[str]:
    """Return the entries that would match a URL, longest first, with ties broken by the longer host."""
    labels = host.split(".")
    entries = [
        ".".join(labels[-depth:]) + _SEPARATOR + path[:length]
        for depth in range(len(labels), 0, -1)
        for length in path_lengths.get(depth, ())
        if length <= len(path)
    ]
    return sorted(entries, key=len, reverse=True)


def _lookup_rules(rules: UrlRules, entries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each entry matches a stored rule, and whether that rule is a block rule."""
    digests = _hash_entries(entries, rules.hash)
    entry_array = pa.array(entries, pa.string())
    order = np.argsort(digests)
    sorted_digests = digests[order]
    is_rule = np.zeros(len(entries), bool)
    is_blocked = np.zeros(len(entries), bool)
    for batch in rules.file.batches():
        stored = batch["digest"].to_numpy()
        pending = order[
            sorted_digests.searchsorted(stored[0]) : sorted_digests.searchsorted(
                stored[-1], "right"
            )
        ]
        positions = stored.searchsorted(digests[pending])
        # Rules with colliding digests are adjacent, so probe each in turn.
        while len(pending):
            has_digest = (positions < len(stored)) & (
                stored.take(positions, mode="clip") == digests[pending]
            )
            pending = pending[has_digest]
            positions = positions[has_digest]
            is_match = np.asarray(
                pc.equal(batch["entry"].take(positions), entry_array.take(pending))
            )
            is_rule[pending[is_match]] = True
            is_blocked[pending[is_match]] = batch["is_blocked"].take(
                positions[is_match]
            )
            positions += 1
    return is_rule, is_blocked


def extract_host_and_path(url: str) -> tuple[Column, Column]:
    """Extract the host (from the first ``://`` up to ``/``, ``?`` or ``#``) and the path (up to ``?`` or ``#``).

    The host is ASCII-lowercased and keeps any userinfo and port. Both are empty if the URL is null or has no ``://``.
    """
    return ascii_lower(
        F.regexp_extract(sanitize_utf8(url), _URL_PATTERN, 1)
    ), F.regexp_extract(sanitize_utf8(url), _URL_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, *, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the longest matching ``rule``, and that rule's ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. If nothing matches, as
    with a null URL, the rule is null and the verdict is ``default``. Existing columns with these four names are
    replaced; all rows and other columns are preserved.
    """

    def match_rules(urls: pa.Array) -> pa.Array:
        candidates = [
            _candidate_entries(*url.split(_SEPARATOR), rules.path_lengths)
            for url in urls.to_pylist()
        ]
        entries = list(chain.from_iterable(candidates))
        is_rule, is_blocked = _lookup_rules(rules, entries)
        matches = np.flatnonzero(is_rule)
        rows = np.repeat(np.arange(len(urls)), list(map(len, candidates)))[matches]

        names = [None] * len(urls)
        verdicts = [default] * len(urls)
        for row, idx in zip(rows[run_start_mask(rows)], matches[run_start_mask(rows)]):
            names[row], verdicts[row] = entries[idx].replace(_SEPARATOR, ""), (
                "block" if is_blocked[idx] else "allow"
            )
        return to_struct_array(
            rule=pa.array(names, pa.string()), verdict=pa.array(verdicts, pa.string())
        )

    host, path = extract_host_and_path(url)
    rule_match = text_udf(match_rules, "rule string, verdict string")(
        F.concat_ws(_SEPARATOR, "host", "path")
    )
    return with_struct_fields(
        pages.withColumns({"host": host, "path": path}), rule_match
    )
