"""Web archive that stores each payload once, under its verified digest.

An archive is a folder of two tables. ``payloads`` has one row per distinct payload, keyed by its
SHA-256; ``records`` has the exact WARC and HTTP header bytes of every record and the key of its
payload. Joining them on the key gives back the original records, byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.sources.tables import read_table
from hamper.sources.workspace import new_run_dir

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: eight digits for each ten hexadecimal ones."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _lines(*fields: tuple[str, Column]) -> Column:
    """One header line per field; a field whose value is null has none."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit("")) for name, value in fields])


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured: str = "2024-01-01T00:00:00Z", id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page to the new folder `path`.

    The payload is the page's HTML in UTF-8, empty if null. Of the pages with equal payloads the one
    with the smallest id is a response, the others are revisits that refer to it. A null id comes last
    and a null URL leaves out the target line. Of repeated rows with one id, each has its own record.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    keyed = pages.select(F.col(id_col).cast("long").alias("record_id"), F.col(url_col).alias("url"),
                         payload.alias("payload")).withColumn("payload_key", F.sha2("payload", 256))
    (keyed.groupBy("payload_key").agg(F.min("record_id").alias("first_id"), F.any_value("payload").alias("payload"))
     .write.parquet(f"{path}/payloads"))

    first = pages.sparkSession.read.parquet(f"{path}/payloads").select("payload_key", "first_id")
    records = keyed.withColumn("sha1", base32_sha1(F.col("payload"))).withColumn(
        "size", F.octet_length("payload")).drop("payload").join(first, "payload_key")
    revisit = ~F.col("record_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(_END * 2))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    warc = F.concat(F.lit(f"WARC/1.1{_END}"), _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _page_uri(F.col("record_id"))),
        ("WARC-Date", F.lit(captured)), ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisit, _page_uri(F.col("first_id")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", block.cast("string"))),
        F.lit(_END))
    (records.select("record_id", "payload_key", warc.alias("warc_header"), http.alias("http_header"))
     .write.parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: (record_id, record_type, refers_to, payload, record).

    record_type and refers_to are read from the record's own header; payload is the full one, also for
    a revisit; record has the exact bytes of the WARC record. A payload that does not match its key
    stops the read with an error.
    """
    key = F.when(F.sha2("payload", 256) == F.col("payload_key"), F.col("payload_key")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_key"))))
    payloads = spark.read.parquet(f"{path}/payloads").select(key.alias("payload_key"), "payload")
    joined = spark.read.parquet(f"{path}/records").join(payloads, "payload_key")
    # Only a line feed ends a header line; a URL may hold other characters that end lines elsewhere.
    header = lambda name, value: F.regexp_extract("warc_header", f"(?md)^{name}: {value}\\r$", 1)
    kind = header("WARC-Type", "(\\w+)")
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return joined.select(
        "record_id", kind.alias("record_type"),
        F.expr("try_cast(regexp_extract(warc_header, '(?md)^WARC-Refers-To: <urn:page:(-?[0-9]+)>', 1) as long)").alias("refers_to"),
        "payload", F.concat(F.encode("warc_header", "UTF-8"), F.encode("http_header", "UTF-8"), body,
                            F.lit(_END.encode() * 2)).alias("record"))


def run_web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each record's payload and kind."""
    path = new_run_dir(spark, "web-archive")
    write_archive(read_table(spark, source_dir, "pages"), path)
    return read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), "record_type", "refers_to")
