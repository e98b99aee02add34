"""Reply documents in the call log: decoding, unwrapping and shredding to rows.

Replies arrive as SOAP envelopes (report payloads base64-encoded inside
``reportBytes``, faults with nested details), as REST JSON, sometimes gzipped
or wrapped in a multipart body.  Everything except gunzip runs as Spark
built-ins (``from_xml``, ``from_json``, regex, base64); gunzip has no built-in
and runs as an Arrow-batched pandas UDF over the binary column only.

Malformed documents never fail a job: ``from_xml`` runs in PERMISSIVE mode
with a corrupt-record column, and such rows are flagged for the rejects table.
"""

from __future__ import annotations

import gzip
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from erpflow.functions.scalars import decode_xml_entities

XML_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "ignoreNamespace": "true"}
_LOCAL = r"(?:[A-Za-z_][\w.-]*:)?"


@F.pandas_udf(StringType())
def gunzip_utf8(raw: pd.Series) -> pd.Series:
    """Gunzip and decode UTF-8; NULL when the bytes are not gzip or not UTF-8."""
    def one(b):
        if b is None:
            return None
        try:
            return gzip.decompress(b).decode("utf-8")
        except (OSError, EOFError, UnicodeDecodeError, ValueError):
            return None
    return pd.Series([one(b) for b in raw], dtype=object)


# Marked nondeterministic so the optimizer evaluates it once per row instead of
# copying it into both a pushed-down filter and the projection.
gunzip_utf8 = gunzip_utf8.asNondeterministic()


def raw_text(calls: DataFrame) -> Column:
    """The stored reply as text: ``body``, or ``raw_body`` gunzipped when the
    encoding is gzip, else ``raw_body`` decoded as UTF-8 (NULL if invalid)."""
    is_gzip = F.lower(F.coalesce(F.col("encoding"), F.lit(""))) == "gzip"
    unzipped = gunzip_utf8(F.when(is_gzip & F.col("body").isNull(), F.col("raw_body")))
    plain = F.call_function("try_validate_utf8", F.col("raw_body").cast("string"))
    return F.coalesce(F.col("body"), F.when(is_gzip, unzipped).otherwise(plain))


def strip_envelope(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out``: the first multipart part's content of ``raw`` (when the content
    type names a boundary), without a leading XML declaration or surrounding white
    space.  Each intermediate value is its own column so that it is computed once."""
    d = (df.withColumn("_boundary", F.regexp_extract(F.col("content_type"), r'(?i)boundary="?([^";]+)"?', 1))
         .withColumn("_marker", F.concat(F.lit("--"), F.col("_boundary"))))
    is_multi = (F.lower(F.coalesce(F.col("content_type"), F.lit(""))).startswith("multipart")
                & (F.col("_boundary") != "") & F.coalesce(F.instr(F.col(raw), F.col("_marker")) > 0, F.lit(False)))
    part = F.call_function("substring_index",
                           F.call_function("substring_index", F.col(raw), F.col("_marker"), F.lit(2)),
                           F.col("_marker"), F.lit(-1))
    part = F.regexp_replace(F.regexp_replace(part, r"^(?s).*?\r?\n\r?\n", ""), r"^[\r\n]+|[\r\n]+$", "")
    d = d.withColumn("_body", F.when(is_multi, part).otherwise(F.col(raw)))
    cleaned = F.regexp_replace(F.regexp_replace(F.col("_body"), r"^\s*<\?xml[^>]*\?>", ""), r"^\s+|\s+$", "")
    return d.withColumn(out, cleaned).drop("_boundary", "_marker", "_body")


def decode_bodies(calls: DataFrame) -> DataFrame:
    """Add ``text`` (clean reply text) and ``ok`` (bytes could be decoded) to every call."""
    with_raw = calls.withColumn("_raw", raw_text(calls))
    return strip_envelope(with_raw, "_raw", "text").withColumn("ok", F.col("_raw").isNotNull()).drop("_raw")


def _well_formed(text: Column) -> Column:
    parsed = F.from_xml(text, "_probe STRING, _corrupt STRING", XML_OPTS)
    return text.isNotNull() & (F.trim(text) != "") & parsed.isNotNull() & parsed["_corrupt"].isNull()


def report_row_schema(fields: Sequence[str], row_tag: str = "G_1") -> str:
    cols = ", ".join(f"{f}: STRING" for f in fields)
    return f"{row_tag} ARRAY<STRUCT<{cols}>>, _corrupt STRING"


def read_report_files(spark: SparkSession, path: str, fields: Sequence[str], row_tag: str = "G_1") -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of report files of any size: the ``fields`` of each record as text, with its ``file``.

    The files are cut at the end tag of their records, so tasks share one large file and hold one
    record at a time.  A record that cannot be read is a reject with its text.  A file that ends before
    its root element does was cut off: as with a reply, none of its records count, and the file is a reject.
    """
    pieces = spark.read.option("lineSep", f"</{row_tag}>").text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    record = F.regexp_extract("value", rf"(?s)<{row_tag}[\s>].*", 0)
    pieces = pieces.select("file", "value", F.when(record != "", F.concat(record, F.lit(f"</{row_tag}>"))).alias("text"))
    whole = pieces.where(F.col("text").isNull() & F.rtrim("value").rlike(r"</[^<>]+>\s*$")).select("file").distinct()
    schema = ", ".join([*(f"`{f}` STRING" for f in fields), "_corrupt STRING"])
    parsed = pieces.where("text is not null").join(whole, "file", "left_semi").select("file", "text", F.from_xml("text", schema, XML_OPTS).alias("_r"))
    bad = F.col("_r").isNull() | F.col("_r._corrupt").isNotNull()
    cut_off = pieces.select("file").distinct().join(whole, "file", "left_anti").select("file", F.lit(None).cast("string").alias("text"), F.lit("cut off").alias("error"))
    return (parsed.where(~bad).select("file", *[F.nullif(F.col(f"_r.{f}"), F.lit("")).alias(f) for f in fields]),
            parsed.where(bad).select("file", "text", F.lit("malformed").alias("error")).unionByName(cut_off))


def unwrap_reports(calls: DataFrame, fields: Sequence[str] | None = None, row_tag: str = "G_1") -> DataFrame:
    """Decode the report document of each SOAP report reply.

    Adds ``document`` (decoded text when usable), ``ok`` and ``error``
    (``malformed`` or ``missing payload``).  With ``fields`` the document is also
    parsed once into ``_rows`` (the ``row_tag`` elements, as strings; NULL when
    the reply is unusable), and a document that does not parse counts as malformed.
    """
    d = decode_bodies(calls).drop("ok")
    text = F.col("text")
    payload = F.regexp_replace(F.regexp_extract(text, rf"<{_LOCAL}reportBytes(?:\s[^>]*)?>([^<]*)<", 1), r"[\r\n]", "")
    d = (d.withColumn("_env", F.from_xml(text, "_probe STRING, _corrupt STRING", XML_OPTS))
         .withColumn("_has_rb", F.coalesce(text.rlike(rf"<{_LOCAL}reportBytes[\s/>]"), F.lit(False)))
         .withColumn("_doc", F.call_function("try_validate_utf8",
                                             F.call_function("try_to_binary", payload, F.lit("base64")).cast("string"))))
    schema = report_row_schema(fields, row_tag) if fields else "_probe STRING, _corrupt STRING"
    d = d.withColumn("_parsed", F.from_xml(F.col("_doc"), schema, XML_OPTS))
    env_ok = text.isNotNull() & (F.trim(text) != "") & F.col("_env").isNotNull() & F.col("_env._corrupt").isNull()
    doc_ok = (F.col("_doc").isNotNull() & (F.trim(F.col("_doc")) != "") & F.col("_parsed").isNotNull()
              & F.col("_parsed._corrupt").isNull())
    error = (F.when(~env_ok, F.lit("malformed")).when(~F.col("_has_rb"), F.lit("missing payload"))
             .when(~doc_ok, F.lit("malformed")))
    d = d.withColumn("error", error)
    ok = F.col("error").isNull()
    cols = [c for c in d.columns if c not in ("_env", "_has_rb", "_doc", "_parsed", "error")]
    extra = [F.when(ok, F.col(f"_parsed.{row_tag}")).alias("_rows")] if fields else []
    return d.select(*cols, "error", ok.alias("ok"), F.when(ok, F.col("_doc")).alias("document"), *extra)


def is_report_reply(calls: DataFrame) -> Column:
    """SOAP replies that carry a report, or gzipped replies (inspected after unzipping)."""
    return ((F.col("protocol") == "SOAP") & F.col("body").isNotNull() & F.col("body").contains("runReportResponse")) \
        | (F.lower(F.coalesce(F.col("encoding"), F.lit(""))) == "gzip")


def shred_report_rows(unwrapped: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("call_id", "called_at")
                      ) -> DataFrame:
    """One row per report row element of the usable documents, in document order.

    ``pos`` is the 0-based position in the document; an empty or absent child
    element is NULL.  Values stay text for the caller to cast.
    """
    # The outer form keeps the optimizer from inferring a non-empty-array filter
    # and pushing it below the parse, which would inline (and repeat) the whole
    # decoding chain; unusable replies give one NULL row, dropped after the explode.
    rows = (unwrapped.select(*keep, F.posexplode_outer("_rows").alias("pos", "_r"))
            .where(F.col("pos").isNotNull()))
    return rows.select(*keep, "pos", *[F.nullif(F.col(f"_r.{f}"), F.lit("")).alias(f) for f in fields])


# Shape of customer-account replies: a single account or an items list of them.
_ADDRESS = "ARRAY<STRUCT<AddressId: BIGINT, City: STRING>>"
_ACCOUNT = f"STRUCT<PartyId: BIGINT, OrigSystemReference: STRING, AccountNumber: STRING, Address: {_ADDRESS}>"
ACCOUNT_REPLY_SCHEMA = (f"PartyId BIGINT, OrigSystemReference STRING, AccountNumber STRING, "
                        f"Address {_ADDRESS}, items ARRAY<{_ACCOUNT}>")


def shred_json_records(replies: DataFrame, body: str = "body") -> DataFrame:
    """Account and address records of JSON replies, root record and items alike.

    Records are the root object when it has ``PartyId`` plus every ``items``
    element; their ``Address`` elements are address records.  ``pos`` is the
    0-based position among kept records of the same kind in the call; records
    without an id are left out.  The body is parsed once.
    """
    objs = replies.where(F.ltrim(F.col(body)).startswith("{")).withColumn(
        "_j", F.from_json(F.col(body), ACCOUNT_REPLY_SCHEMA, {"mode": "PERMISSIVE"}))
    root = F.struct(F.col("_j.PartyId").alias("PartyId"), F.col("_j.OrigSystemReference").alias("OrigSystemReference"),
                    F.col("_j.AccountNumber").alias("AccountNumber"), F.col("_j.Address").alias("Address"))
    records = F.concat(F.when(F.col("_j.PartyId").isNotNull(), F.array(root)).otherwise(F.array().cast(f"ARRAY<{_ACCOUNT}>")),
                       F.coalesce(F.col("_j.items"), F.array().cast(f"ARRAY<{_ACCOUNT}>")))
    objs = objs.withColumn("_recs", records)
    accounts = F.filter(F.col("_recs"), lambda r: r["PartyId"].isNotNull())
    addresses = F.filter(F.flatten(F.transform(F.col("_recs"), lambda r: F.transform(
        F.coalesce(r["Address"], F.array().cast(_ADDRESS)),
        lambda a: F.struct(a["AddressId"].alias("AddressId"), a["City"].alias("City"),
                           r["PartyId"].alias("parent_id"))))), lambda a: a["AddressId"].isNotNull())
    acc = objs.select("call_id", F.posexplode_outer(accounts).alias("pos", "_a")).where(F.col("pos").isNotNull()).select(
        "call_id", F.lit("account").alias("kind"), F.col("pos").cast("int").alias("pos"),
        F.col("_a.PartyId").alias("id"), F.lit(None).cast("bigint").alias("parent_id"),
        F.col("_a.OrigSystemReference").alias("orig_ref"), F.col("_a.AccountNumber").alias("account_number"),
        F.lit(None).cast("string").alias("city"))
    adr = objs.select("call_id", F.posexplode_outer(addresses).alias("pos", "_a")).where(F.col("pos").isNotNull()).select(
        "call_id", F.lit("address").alias("kind"), F.col("pos").cast("int").alias("pos"),
        F.col("_a.AddressId").alias("id"), F.col("_a.parent_id").alias("parent_id"),
        F.lit(None).cast("string").alias("orig_ref"), F.lit(None).cast("string").alias("account_number"),
        F.col("_a.City").alias("city"))
    return acc.unionByName(adr)


FAULT_SCHEMA = ("Body STRUCT<Fault: STRUCT<faultcode: STRING, faultstring: STRING, "
                "detail: STRUCT<Detail: ARRAY<STRUCT<Code: STRING, Message: STRING>>>>>, _corrupt STRING")


def has_fault(text: Column) -> Column:
    return F.coalesce(text.rlike(rf"<{_LOCAL}Fault[\s>]"), F.lit(False))


def fault_string(text: Column) -> Column:
    """The faultstring text with entities decoded; read by the XML parser, or by a
    pattern when the envelope is not well-formed."""
    parsed = F.from_xml(text, FAULT_SCHEMA, XML_OPTS)
    by_pattern = decode_xml_entities(F.nullif(F.regexp_extract(
        text, rf"(?s)<{_LOCAL}faultstring(?:\s[^>]*)?>(.*?)</{_LOCAL}faultstring>", 1), F.lit("")))
    return F.when(parsed["_corrupt"].isNull(), parsed["Body"]["Fault"]["faultstring"]).otherwise(by_pattern)


def explode_fault_details(calls: DataFrame) -> DataFrame:
    """One row per fault (level ``header``, pos 0) and per nested detail (level
    ``line``, pos 1..n in document order) of well-formed SOAP fault replies."""
    d = decode_bodies(calls.where(F.col("protocol") == "SOAP"))
    d = d.withColumn("_f", F.from_xml(F.col("text"), FAULT_SCHEMA, XML_OPTS))
    fault = F.col("_f.Body.Fault")
    usable = has_fault(F.col("text")) & F.col("_f").isNotNull() & F.col("_f._corrupt").isNull() & fault.isNotNull()
    header = F.struct(F.lit("header").alias("level"), F.lit(0).alias("pos"), fault["faultcode"].alias("code"),
                      fault["faultstring"].alias("message"))
    lines = F.transform(F.coalesce(fault["detail"]["Detail"], F.array().cast("ARRAY<STRUCT<Code: STRING, Message: STRING>>")),
                        lambda x, i: F.struct(F.lit("line").alias("level"), (i + 1).cast("int").alias("pos"),
                                              x["Code"].alias("code"), x["Message"].alias("message")))
    rows = F.when(usable, F.concat(F.array(header), lines))
    return (d.select("call_id", F.explode_outer(rows).alias("_r")).where(F.col("_r").isNotNull())
            .select("call_id", "_r.level", "_r.pos", "_r.code", "_r.message"))


def classify_responses(calls: DataFrame, max_message: int = 1000) -> DataFrame:
    """Success and error text of each call.

    SOAP needs status 200, REST 200 or 201; a NULL status fails, and a JSON body
    carrying ``ErrorCode`` or ``ErrorExplanation`` fails whatever its status.  The
    message is NULL on success, else the error fields, the SOAP fault string, or
    status and reason, cut to ``max_message`` characters.
    """
    d = decode_bodies(calls)
    text = F.col("text")
    code = F.get_json_object(text, "$.ErrorCode")
    expl = F.get_json_object(text, "$.ErrorExplanation")
    has_err = code.isNotNull() | expl.isNotNull()
    status = F.col("status_code")
    ok = (F.when(F.col("protocol") == "SOAP", status == 200)
          .when(F.col("protocol") == "REST", status.isin(200, 201) & ~has_err)
          .otherwise(F.lit(False)))
    ok = F.coalesce(ok, F.lit(False))
    fault = F.when((F.col("protocol") == "SOAP") & has_fault(text), fault_string(text))
    message = (F.when(ok, F.lit(None))
               .when(has_err, F.concat(F.coalesce(code, F.lit("")), F.lit(" "), F.coalesce(expl, F.lit(""))))
               .when(fault.isNotNull(), fault)
               .otherwise(F.concat(F.coalesce(status.cast("string"), F.lit("")), F.lit(" "),
                                   F.coalesce(F.col("reason"), F.lit("")))))
    return d.withColumn("success", ok).withColumn("message", F.substring(message, 1, max_message))


def response_field(text: Column, name: str) -> Column:
    """One scalar of a reply: for a JSON object the value at ``$.name`` (or the
    JSON path ``name`` when it starts with ``$``); otherwise the text of the
    first XML element with local name ``name``, entities decoded.  NULL when
    absent or empty.  Malformed documents give NULL, never an error."""
    path = name if name.startswith("$") else f"$.{name}"
    local = name.rsplit(".", 1)[-1]
    as_json = F.get_json_object(text, path)
    as_xml = decode_xml_entities(F.regexp_extract(
        text, rf"(?s)<{_LOCAL}{local}(?:\s[^>]*)?>([^<]*)</{_LOCAL}{local}\s*>", 1))
    value = F.when(F.ltrim(text).startswith("{"), as_json).otherwise(as_xml)
    return F.nullif(F.trim(value), F.lit(""))


def extract_response_fields(replies: DataFrame, fields: dict[str, str], types: dict[str, str] | None = None,
                            text: str = "text") -> DataFrame:
    """Add one column per entry of ``fields`` (output name -> field name or JSON
    path) read from the reply ``text`` (JSON or XML), such as new ids, request ids
    or echoed source ids; ``types`` casts them, unreadable values to NULL."""
    types = types or {}
    cols = [response_field(F.col(text), name).alias(out) for out, name in fields.items()]
    out = replies.select("*", *cols)
    for c, t in types.items():
        out = out.withColumn(c, F.col(c).try_cast(t))
    return out


def shred_nested_xml(replies: DataFrame, schema: str, levels: Sequence[tuple[str, Sequence[str], str]],
                     text: str = "text", keep: Sequence[str] = ("call_id",)) -> dict[str, DataFrame]:
    """Flatten nested levels of XML replies (accounts, their sites, the sites' uses)
    into one DataFrame per level, each row keeping its parent's id.

    ``schema`` is the ``from_xml`` schema of the reply; ``levels`` lists
    (name, path of element names from the root, id field), outermost first, each
    path extending the previous one.  Rows carry ``keep``, ``pos`` (0-based
    within the parent), ``parent_id`` (NULL on the top level) and the element's
    fields.  The reply is parsed once per output; a malformed reply gives no rows.
    """
    parsed = replies.select(*keep, F.from_xml(F.col(text), f"{schema}, _corrupt STRING", XML_OPTS).alias("_x"))
    parsed = parsed.where(F.col("_x").isNotNull() & F.col("_x._corrupt").isNull())
    out: dict[str, DataFrame] = {}
    current, prev_path, prev_id = None, [], None
    for name, path, id_field in levels:
        if current is None:
            arr = F.col("_x")
            for p in path:
                arr = arr[p]
            nxt = parsed.select(*keep, F.lit(None).cast("string").alias("parent_id"),
                                F.posexplode_outer(arr).alias("pos", "_e"))
        else:
            arr = F.col("_e")
            for p in path[len(prev_path):]:
                arr = arr[p]
            nxt = current.select(*keep, F.col(f"_e.{prev_id}").cast("string").alias("parent_id"),
                                 F.posexplode_outer(arr).alias("pos", "_e"))
        nxt = nxt.where(F.col("pos").isNotNull())
        out[name] = nxt
        current, prev_path, prev_id = nxt, list(path), id_field
    flat = {}
    for name, df in out.items():
        fields = [f.name for f in df.schema["_e"].dataType.fields if f.dataType.typeName() not in ("array", "struct")]
        flat[name] = df.select(*keep, "pos", "parent_id", *[F.col(f"_e.{f}").alias(f) for f in fields])
    return flat
