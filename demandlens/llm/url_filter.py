"""URL filtering against a sorted array of digests.

Rules name a host and a path prefix. Their keys (``host`` + ``path``) are hashed to 64 bits
and sorted into one array that every Python worker maps into memory, so the workers of a
machine share one copy. A URL is probed with each parent domain and each path length that
some rule has, in one vectorised binary search per batch; a hit counts only if the stored
string is equal, so a hash collision changes nothing.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """``verdict`` for URLs on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


class DigestArray:
    """Rules in one file: digests in order, then where each rule's text lies, then texts."""

    def __init__(self, path: str):
        count = int(np.fromfile(path, "<u8", 1)[0])
        self.digests = np.memmap(path, "<u8", "r", 8, (count,)) if count else np.empty(0, "<u8")
        self.ends = np.fromfile(path, "<u8", count + 1, offset=8 * (1 + count))
        size = int(self.ends[-1])
        self.texts = np.memmap(path, np.uint8, "r", 8 * (2 + 2 * count), (size,)) if size else b""

    @staticmethod
    def write(path: str, rules: list[UrlRule]) -> None:
        """Write ``rules``; of rules with one host and path the last one holds."""
        unique = {(r.host.lower() + r.path): r for r in rules}
        order = sorted((xxhash.xxh64_intdigest(key), key) for key in unique)
        texts = [f"{unique[key].verdict}\n{key}".encode() for _, key in order]
        with open(path, "wb") as out:
            np.array([len(order)], "<u8").tofile(out)
            np.array([digest for digest, _ in order], "<u8").tofile(out)
            np.cumsum([0, *map(len, texts)]).astype("<u8").tofile(out)
            out.write(b"".join(texts))

    def find(self, keys: list[str]) -> list[str | None]:
        """The verdict of the rule with exactly each key, or None."""
        wanted = np.array([xxhash.xxh64_intdigest(key) for key in keys], "<u8")
        found: list[str | None] = [None] * len(keys)
        places = np.searchsorted(self.digests, wanted)
        inside = places < len(self.digests)
        inside[inside] = self.digests[places[inside]] == wanted[inside]
        for k in np.flatnonzero(inside):
            at = places[k]
            while at < len(self.digests) and self.digests[at] == wanted[k] and found[k] is None:
                verdict, key = bytes(self.texts[self.ends[at] : self.ends[at + 1]]).decode().split("\n", 1)
                found[k] = verdict if key == keys[k] else None
                at += 1
        return found


def _probes(host: str, path: str, lengths: list[int]) -> list[str]:
    """Keys of all rules that could hold for a URL, the longest first."""
    labels = host.split(".") if host else []
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    keys = [name + path[:n] for name in hosts for n in lengths if n <= len(path)]
    return sorted(keys, key=len, reverse=True)


def judge_urls(
    spark: SparkSession, pages: DataFrame, rules: list[UrlRule], default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` after ``page_id``.

    The longest rule that fits decides; ``rule`` is its host and path. Where none fits, the
    URL is in no list and gets ``default``; so does a null URL or one without ``://``,
    whose host and path are empty. ``rules`` are a configured list that fits one machine's
    memory map; they are shipped once to each executor.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    DigestArray.write(file := os.path.join(tempfile.mkdtemp(), name), rules)
    spark.sparkContext.addFile(file)  # copied to every executor, also to later ones
    lengths = sorted({len(r.path) for r in rules})
    opened: dict[str, DigestArray] = {}

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        array = opened.get(name) or opened.setdefault(name, DigestArray(SparkFiles.get(name)))
        probes = [_probes(h.as_py(), p.as_py(), lengths) for h, p in zip(hosts, paths)]
        keys = list(dict.fromkeys(key for own in probes for key in own))
        verdicts = dict(zip(keys, array.find(keys)))
        held = [next((key for key in own if verdicts[key]), None) for own in probes]
        return pa.StructArray.from_arrays(
            [pa.array(held, pa.string()), pa.array([verdicts[k] if k else default for k in held], pa.string())],
            ["rule", "verdict"],
        )

    host, path = url_parts(F.col(url_column))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parted.withColumn("judged", judge("host", "path")).select("page_id", "host", "path", "judged.*")
