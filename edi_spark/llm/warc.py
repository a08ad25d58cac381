"""WARC archives of web pages: written in sorted shards of bounded file size, and read back.

Pages are range-partitioned and sorted by id. Each task compresses its records one by one and
starts a new file when the compressed size reaches the limit. Equal payloads are stored once:
the page with the smallest id holds it, the others revisit that record. Spark's own committer
writes the files under temporary names; they get their final names when all are complete, and
a manifest that lists them comes last. Readers trust the manifest alone, so a broken run is
never read. The same pages always give the same files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edi_spark.llm.sharding import place, splitters
from edi_spark.llm.text_batches import limit_batches
from edi_spark.plans.materialize import materialize

#: Compressed bytes at which a file is full. One file passes through a task's memory whole.
FILE_BYTES = 32 << 20
#: Payload that one task writes, about, unless the number of shards is given.
TASK_BYTES = 512 << 20
MANIFEST = "manifest.json"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def _member(data: bytes) -> bytes:
    """One gzip member, the same for the same data."""
    squeeze = zlib.compressobj(4, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def _record(page_id: int, url: str | None, payload: bytes, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [
        f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*head, "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n"


def _files(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def write_warc(
    pages: DataFrame, folder: str, shards: int | None = None, least_bytes: int = 0, file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new folder.

    A null html is an empty payload, a null url ``about:blank``. Payloads of at least
    ``least_bytes`` are stored once. Rows without an id are left out; rows that repeat an id
    and a payload each give a record, the later ones revisits of the first.
    """
    spark = pages.sparkSession
    limit_batches(spark)
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    prints = materialize(pages.select("page_id", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1")))
    keys = prints.select(F.col("page_id").alias("h"), F.col("page_id").alias("id"), (F.col("size") + 500).alias("size"))
    if shards is None:
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (keys.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES)
    bounds = splitters(keys, shards)
    first = materialize(prints.where(F.col("size") >= least_bytes).groupBy("sha1", "size").agg(F.min("page_id").alias("first")))
    known = prints.join(first, ["sha1", "size"], "left").select("page_id", "size", "sha1", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    # What is known of a page meets the page in its sorted range, which saves a join of the payloads.
    none = lambda kind: F.lit(None).cast(kind)
    both = known.select("page_id", F.lit(0).alias("part"), "size", "sha1", "refers_to", none("string").alias("url"), none("binary").alias("payload")).union(
        pages.select("page_id", F.lit(1), none("long"), none("string"), none("long"), "url", "payload")
    )
    shard = place(bounds, F.struct(F.col("page_id").alias("h"), F.col("page_id").alias("id")))
    ranged = both.repartitionById(len(bounds) + 1, shard.cast("int")).sortWithinPartitions("page_id", "part", "sha1")

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members, total, about = [], 0, {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.part == 0:
                    if about.get("page_id") != row.page_id:
                        about = {"page_id": row.page_id, "refers_to": None if pd.isna(row.refers_to) else int(row.refers_to), "seen": set()}
                    continue
                payload = bytes(row.payload)
                sha1 = hashlib.sha1(payload).hexdigest()
                again = sha1 in about["seen"] and len(payload) >= least_bytes
                about["seen"].add(sha1)
                refers = row.page_id if again else about["refers_to"]
                member = _member(_record(row.page_id, row.url, payload, len(payload), sha1, refers, date))
                members.append(member)
                total += len(member)
                if total >= file_bytes:
                    yield whole(members)
                    members, total = [], 0
        if members:
            yield whole(members)

    def whole(members: list[bytes]) -> pd.DataFrame:
        # Spark ends each text row with the separator, here the zero byte in which a member
        # of under 16 MB ends anyway; a larger one is followed by an empty member.
        if members[-1][-1]:
            members = [*members, _EMPTY_MEMBER]
        return pd.DataFrame({"file": [b"".join(members)[:-1]]})

    made = f"{folder.rstrip('/')}/.writing-{uuid.uuid4().hex}"
    ranged.mapInPandas(compress, "file binary").select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).option("lineSep", "\0").text(made)
    files, top = _files(spark, folder)
    path, listed = spark._jvm.org.apache.hadoop.fs.Path, []

    def rename(old, new) -> None:
        if not files.rename(old, new):
            raise OSError(f"{old} could not be renamed to {new}")

    for status in files.listStatus(path(made)):
        name = status.getPath().getName()
        if found := re.match(r"part-(\d+)-.*-c(\d+)", name):
            if status.getLen():
                listed.append({"name": f"pages-{found[1]}-{found[2]}.warc.gz", "bytes": status.getLen()})
                rename(status.getPath(), path(top, listed[-1]["name"]))
    files.delete(path(made), True)
    out = files.create(path(top, f"{MANIFEST}.writing"), False)
    out.write(bytearray(json.dumps(sorted(listed, key=lambda x: x["name"]), indent=1).encode()))
    out.close()
    rename(path(top, f"{MANIFEST}.writing"), path(top, MANIFEST))


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)), 1 << 20)
    while stream.readline().strip():
        head = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        yield head, block


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a finished folder: page_id, url, record_type, payload (null for revisits), payload_bytes, payload_digest, refers_to.

    Digests are computed from the stored payload again; a revisit has those of the page it refers to.
    """
    names = json.loads(spark.read.text(f"{folder.rstrip('/')}/{MANIFEST}", wholetext=True).first()[0])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows, size = [], 0
                for head, block in _records(data):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    page = lambda name: int(head[name].removeprefix("<urn:page:").removesuffix(">"))
                    if head["WARC-Type"] == "revisit":
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        rows.append((page("WARC-Record-ID"), head["WARC-Target-URI"], "revisit", None, length, head["WARC-Payload-Digest"].removeprefix("sha1:"), page("WARC-Refers-To")))
                    else:
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        rows.append((page("WARC-Record-ID"), head["WARC-Target-URI"], "response", payload, len(payload), digest, None))
                    size += len(block)
                    if size > 4 << 20:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]).astype({"refers_to": "Int64"})

    schema = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    if not names:
        return spark.createDataFrame([], schema)
    paths = [f"{folder.rstrip('/')}/{n['name']}" for n in names]
    return spark.read.format("binaryFile").load(paths).select("content").mapInPandas(parse, schema)
