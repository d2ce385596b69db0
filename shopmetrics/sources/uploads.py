"""Uploaded delimited files, stored one physical line per row.

Each file is decoded as UTF-8 when every line is valid UTF-8, otherwise as
Windows-1254 (the Turkish code page). The delimiter comes from the first
line. Files are then read three ways: a quote-aware parse that skips rows
longer than the header, a semicolon recovery that folds surplus fields into
the last column, and a repair against the known header of the file's kind.

All steps are Spark jobs over the line table: per-file facts (encoding,
delimiter, header) are one grouped aggregation joined back on the file key,
and fields are split per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"

# Header aliases used by older exports, mapped to the canonical column names.
HEADER_ALIASES = {"BRANCH": "BRANCH_ID", "CUSTOMERID": "USERID", "USER_ID": "USERID",
                  "GENDER": "USERGENDER"}

# The good header of each kind of upload file, in column order.
KNOWN_HEADERS = {
    "details": ["ORDERID", "ORDERDETAILID", "AMOUNT", "UNITPRICE", "TOTALPRICE", "ITEMID", "ITEMCODE"],
    "orders": ["ORDERID", "BRANCH_ID", "DATE_", "USERID", "NAMESURNAME", "TOTALBASKET"],
    "customers": ["USERID", "USERNAME_", "NAMESURNAME", "STATUS_", "USERGENDER", "USERBIRTHDATE",
                  "REGION", "CITY", "TOWN", "DISTRICT", "ADDRESSTEXT"],
}

# Candidate delimiters after ';', in order of preference on ties.
OTHER_DELIMITERS = (",", "\t", "|")


def _valid_utf8(raw: Column) -> Column:
    return F.is_valid_utf8(raw.cast("string"))


def decode_windows_1254(raw: Column) -> Column:
    """Decode bytes as Windows-1254: Latin-1 with the Turkish and 0x80-0x9F code points remapped."""
    latin = F.decode(raw, "ISO-8859-1")
    # Latin-1 characters whose byte means something else in Windows-1254, in byte order
    # 0x80-0x9F, then 0xD0, 0xDD, 0xDE, 0xF0, 0xFD, 0xFE.
    src = "".join(chr(b) for b in range(0x80, 0xA0)) + "ÐÝÞðýþ"
    dst = ("€\u0081‚ƒ„…†‡ˆ‰Š‹Œ\u008d\u008e\u008f"
           "\u0090‘’“”•–—˜™š›œ\u009d\u009eŸ"
           "ĞİŞğış")
    return F.translate(latin, src, dst)


def decoded_lines(upload_lines: DataFrame) -> DataFrame:
    """Lines as text with their file's encoding; trailing CR and a leading BOM removed.

    Adds ``encoding`` ('utf-8' or 'windows-1254'), ``text`` and ``line1_text``
    (line 1 decoded by its own validity, for delimiter detection).
    """
    lines = upload_lines.dropDuplicates(["file_id", "line_no"])
    per_file = lines.groupBy("file_id").agg(
        F.min(_valid_utf8(F.col("raw")).cast("int")).alias("_utf8"),
        F.count("*").alias("lines"),
        F.max_by(F.col("raw"), F.when(F.col("line_no") == 1, 1)).alias("_line1"))
    per_file = per_file.select(
        "file_id", "lines",
        F.when(F.col("_utf8") == 1, "utf-8").otherwise("windows-1254").alias("encoding"),
        F.when(_valid_utf8(F.col("_line1")), F.decode(F.col("_line1"), "UTF-8"))
        .otherwise(decode_windows_1254(F.col("_line1"))).alias("_l1"))
    per_file = per_file.withColumn("line1_text", _strip_line(F.col("_l1"), True)).drop("_l1")
    joined = lines.join(per_file, "file_id")
    text = F.when(F.col("encoding") == "utf-8", F.decode(F.col("raw"), "UTF-8")).otherwise(
        decode_windows_1254(F.col("raw")))
    return joined.withColumn("text", _strip_line(text, F.col("line_no") == 1))


def _strip_line(text: Column, first) -> Column:
    t = F.regexp_replace(text, "\r$", "")
    first_col = first if isinstance(first, Column) else F.lit(first)
    return F.when(first_col & t.startswith(BOM), F.substring(t, 2, 1 << 30)).otherwise(t)


def delimiter_of(line1: Column) -> Column:
    """';' if present, else the most frequent of ',', tab and '|' (ties to the earlier); ',' if none."""
    counts = [F.size(F.split(line1, "\\" + d if d == "|" else d, -1)) - 1 for d in OTHER_DELIMITERS]
    comma, tab, pipe = counts
    best = (F.when((comma >= tab) & (comma >= pipe) & (comma > 0), ",")
            .when((tab >= pipe) & (tab > 0), "\t")
            .when(pipe > 0, "|")
            .otherwise(","))
    return F.when(line1.contains(";"), ";").otherwise(best)


def detect_delimiters(upload_lines: DataFrame) -> DataFrame:
    """One row per file: delimiter, encoding, line count and name."""
    dec = decoded_lines(upload_lines)
    files = dec.groupBy("file_id").agg(
        F.first("file_name").alias("file_name"), F.first("line1_text").alias("line1"),
        F.first("encoding").alias("encoding"), F.first("lines").alias("lines"))
    return files.select("file_id", "file_name", delimiter_of(F.col("line1")).alias("delimiter"),
                        "encoding", F.col("lines").cast("bigint"))


def split_quoted(text: Column, delim: Column) -> Column:
    """Split one line at delimiters outside double quotes.

    A quote toggles the quoted state, '""' inside quotes is one '"', and an
    unclosed quote runs to the end of the line. Quote characters that open or
    close a quoted stretch are dropped. Delimiters to split at become line
    breaks first, which no line contains.
    """
    parts = F.split(text, '"', -1)

    def mark(part: Column, i: Column) -> Column:
        inner = (i > 0) & (i < F.size(parts) - 1)
        return (F.when(i % 2 == 1, part).when(inner & (part == ""), '"')
                .otherwise(F.replace(part, delim, F.lit("\n"))))

    return F.split(F.array_join(F.transform(parts, mark), ""), "\n", -1)


def conform_name(name: Column) -> Column:
    """Header name: quotes and surrounding white space stripped, upper case, aliases resolved."""
    n = F.upper(F.regexp_replace(F.translate(name, '"', ""), r"(?U)^\s+|\s+$", ""))
    out = n
    for alias, canonical in HEADER_ALIASES.items():
        out = F.when(n == alias, canonical).otherwise(out)
    return out


def _with_delimiter(upload_lines: DataFrame) -> DataFrame:
    dec = decoded_lines(upload_lines)
    return dec.withColumn("delimiter", delimiter_of(F.col("line1_text")))


def _plain_split(text: Column, delim: Column) -> Column:
    return F.split(text, F.concat(F.lit("\\Q"), delim, F.lit("\\E")), -1)


def _long(rows: DataFrame, fields: str, names: str) -> DataFrame:
    """Rows with a field array and a header array to one row per column."""
    exploded = rows.select("file_id", "line_no", F.posexplode(names).alias("_i", "column_name"), fields)
    value = F.try_element_at(F.col(fields), (F.col("_i") + 1).cast("int"))
    return exploded.select("file_id", "line_no", "column_name",
                           F.when(value != "", value).alias("value"))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with its conformed header names (from line 1)."""
    first = lines.where(F.col("line_no") == 1).select(
        "file_id", F.transform(_plain_split(F.col("text"), F.col("delimiter")), conform_name).alias("names"))
    return first


def parse_upload_files(upload_lines: DataFrame) -> DataFrame:
    """Quote-aware parse of every file into (file, line, column, value) rows."""
    lines = _with_delimiter(upload_lines)
    headers = file_headers(lines)
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    split = data.withColumn("_f", split_quoted(F.col("text"), F.col("delimiter")))
    rows = split.join(headers, "file_id").where(F.size("_f") <= F.size("names"))
    return _long(rows, "_f", "names")


def recover_ragged_rows(upload_lines: DataFrame) -> DataFrame:
    """Semicolon files: split at every ';', surplus fields folded into the last column."""
    lines = _with_delimiter(upload_lines).where(F.col("delimiter") == ";")
    headers = file_headers(lines)
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    rows = data.join(headers, "file_id").withColumn(
        "_f", F.split(F.col("text"), ";", F.size("names")))
    return _long(rows, "_f", "names")


def file_kind(file_name: Column) -> Column:
    """The word before the first '_' of the file name's last path part."""
    base = F.element_at(F.split(file_name, "/", -1), -1)
    return F.split(base, "_", 2).getItem(0)


def repair_with_header(upload_lines: DataFrame) -> DataFrame:
    """Rows split against the known good header of the file's kind, padded or truncated."""
    lines = _with_delimiter(upload_lines).withColumn("kind", file_kind(F.col("file_name")))
    known = F.create_map(*[x for k, h in KNOWN_HEADERS.items()
                           for x in (F.lit(k), F.array(*[F.lit(c) for c in h]))])
    lines = lines.withColumn("names", known[F.col("kind")]).where(F.col("names").isNotNull())
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    plain = _plain_split(F.col("text"), F.col("delimiter"))
    data = data.withColumn("_plain", plain)
    needs_quotes = F.size("_plain") != F.size("names")
    quoted = data.where(needs_quotes).withColumn("_f", split_quoted(F.col("text"), F.col("delimiter")))
    simple = data.where(~needs_quotes).withColumn("_f", F.col("_plain"))
    rows = simple.unionByName(quoted)
    return _long(rows, "_f", "names")
