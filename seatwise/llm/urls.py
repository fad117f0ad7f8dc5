"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule names a host, with all its subdomains, and the start of a path. The
rules' 64-bit XXH64 digests are sorted into one file, together with the rules
themselves. Spark copies the file to every executor, whose Python workers map
it into memory and share its pages; each URL's possible rules are found by
binary search over whole batches, and a digest that is found counts only if
the stored text is the same.
"""

from __future__ import annotations

import functools
import re
import struct
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.session import work_dir


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


# The most specific rule decides; example.org stands for a site with mixed sections.
RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)
DEFAULT_VERDICT = "allow"
_PARTS = re.compile(r"([^/?#]*)([^?#]*)")
_HEADER = struct.Struct("<QQ")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    start = -1 if url is None else url.find("://")
    if start < 0:
        return "", ""
    host, path = _PARTS.match(url, start + 3).groups()
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), path


def index_bytes(rules: Iterable[Rule]) -> bytes:
    """The index file: counts, path lengths, sorted digests, text offsets, verdicts and texts.

    Of rules with the same host and path the last one counts.
    """
    last = {(r.host + r.path).encode(): r for r in rules}
    keys = sorted(last, key=lambda k: (xxhash.xxh64_intdigest(k), k))
    lengths = sorted({len(r.path) for r in last.values()}, reverse=True)
    ends = np.cumsum([0, *map(len, keys)], dtype="<u8")
    return b"".join([_HEADER.pack(len(keys), len(lengths)), np.array(lengths, "<u8").tobytes(),
                     np.array([xxhash.xxh64_intdigest(k) for k in keys], "<u8").tobytes(), ends.tobytes(),
                     bytes(last[k].verdict == "block" for k in keys), b"".join(keys)])


class UrlIndex:
    """A mapped index file."""

    def __init__(self, data: np.ndarray):
        count, n_lengths = _HEADER.unpack(data[:_HEADER.size].tobytes())
        at = _HEADER.size
        sizes = (8 * n_lengths, 8 * count, 8 * (count + 1), count)
        parts = []
        for size in sizes:
            parts.append(data[at:at + size])
            at += size
        self.lengths = parts[0].view("<u8").tolist()
        self.digests, self.ends, self.blocked = parts[1].view("<u8"), parts[2].view("<u8"), parts[3]
        self.texts = data[at:]

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule text that would fit the URL, longest first; of equal ones that with the longer host."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
        fits = [(h, path[:n]) for h in hosts for n in self.lengths if n <= len(path)]
        return [h + p for h, p in sorted(fits, key=lambda x: (-len(x[0]) - len(x[1]), -len(x[0])))]

    def find(self, keys: Sequence[str]) -> np.ndarray:
        """The position of each key in the index, or -1."""
        raw = [k.encode("utf-8", "surrogatepass") for k in keys]
        digests = np.array([xxhash.xxh64_intdigest(k) for k in raw], "<u8")
        at = np.searchsorted(self.digests, digests)
        found = np.full(len(raw), -1)
        for i in np.flatnonzero(np.take(self.digests, np.minimum(at, len(self.digests) - 1)) == digests
                                if len(self.digests) else []):
            j = int(at[i])
            while j < len(self.digests) and self.digests[j] == digests[i]:  # different texts may share a digest
                if self.texts[int(self.ends[j]):int(self.ends[j + 1])].tobytes() == raw[i]:
                    found[i] = j
                    break
                j += 1
        return found


@functools.lru_cache(maxsize=4)
def _mapped(name: str) -> UrlIndex:
    return UrlIndex(np.memmap(SparkFiles.get(name), np.uint8, "r"))


def publish_index(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Write the index to the shared folder and have Spark copy it to every executor; returns its name."""
    name = f"url-rules-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(index_bytes(rules))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_url(url: Column, index: str, default: str = DEFAULT_VERDICT) -> Column:
    """A struct of ``host``, ``path``, ``rule`` and ``verdict`` for a URL column."""
    @F.pandas_udf("struct<host:string,path:string,rule:string,verdict:string>")
    def of(urls: pd.Series) -> pd.DataFrame:
        rules, rows, keys, owner = _mapped(index), [], [], []
        for i, url in enumerate(urls):
            host, path = split_url(url)
            rows.append([host, path, None, default])
            fits = rules.candidates(host, path)
            keys += fits
            owner += [i] * len(fits)
        for i, key, at in zip(owner, keys, rules.find(keys)):
            if at >= 0 and rows[i][2] is None:
                rows[i][2:] = key, "block" if rules.blocked[at] else "allow"
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return of(url)


def judge_pages(pages: DataFrame, rules: Iterable[Rule] = RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides; without one ``rule`` is null and the
    verdict is ``default``. Repeated rows stay.
    """
    found = judge_url(F.col("url"), publish_index(pages.sparkSession, rules), default)
    return pages.select("page_id", found.alias("f")).select("page_id", "f.host", "f.path", "f.rule", "f.verdict")
