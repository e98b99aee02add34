"""Outbound documents and files: nested JSON and XML per parent, zipped CSV batches.

Documents are built with built-in expressions: children are rendered with
``to_json`` or string concatenation with XML escaping, joined in a stated order
to parts of bounded size, and the parts to one text per parent.  Only the zip archive runs Python, per batch, through Arrow.
"""

from __future__ import annotations

import base64
import io
import zipfile
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def xml_escape(c: Column) -> Column:
    """Escape text for an XML element body or attribute."""
    out = c.cast("string")
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def cdata(c: Column) -> Column:
    """Wrap text in a CDATA section (a ``]]>`` inside is split across two sections)."""
    return F.concat(F.lit("<![CDATA["), F.replace(c.cast("string"), F.lit("]]>"), F.lit("]]]]><![CDATA[>")),
                    F.lit("]]>"))


def xml_element(name: str, value: Column, as_cdata: bool = False, keep_empty: bool = False) -> Column:
    """``<name>value</name>``; a NULL value gives no element (or ``<name/>`` when kept)."""
    body = cdata(value) if as_cdata else xml_escape(value)
    el = F.concat(F.lit(f"<{name}>"), body, F.lit(f"</{name}>"))
    return F.coalesce(el, F.lit(f"<{name}/>" if keep_empty else ""))


def xml_record(name: str, parts: Sequence[Column]) -> Column:
    """An element holding the concatenation of already-rendered parts."""
    return F.concat(F.lit(f"<{name}>"), F.concat_ws("", *parts), F.lit(f"</{name}>"))


def gather(children: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """One row per parent key with the children's ``value`` in ``order`` as an array."""
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], value.alias("_v"))
    g = children.groupBy(*key).agg(F.sort_array(F.collect_list(packed)).alias("_arr"))
    return g.select(*key, F.transform("_arr", lambda x: x["_v"]).alias(name))


def gather_text(children: DataFrame, key: Sequence[str], order: Sequence[str], text: Column, name: str, separator: str = "",
                width: int = 1000) -> DataFrame:
    """One row per parent key with the children's ``text`` joined in ``order``.

    The first order column is a whole number, at best a dense id.  Children within ``width`` of each
    other become one part, and the parts are joined in order, so a parent with very many children
    never needs them all in one array.
    """
    def joined(rows: DataFrame, keys: Sequence[str], by: Sequence[str], out: str) -> DataFrame:
        packed = F.sort_array(F.collect_list(F.struct(*by, "_text")))
        return rows.groupBy(*keys).agg(F.array_join(F.transform(packed, lambda x: x["_text"]), separator).alias(out))

    by = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    parts = children.select(*key, F.floor(F.col(order[0]) / width).alias("_part"), *by, text.alias("_text"))
    return joined(joined(parts, [*key, "_part"], [f"_o{i}" for i in range(len(order))], "_text"), key, ["_part"], name)


def attach_json(parent: DataFrame, children: DataFrame, key: Sequence[str], order: Sequence[str], document: Column, name: str) -> DataFrame:
    """Parent rows with the JSON ``document`` of each child as the text of an array, ``[]`` when there are none."""
    g = gather_text(children, key, order, document, name, ",")
    return parent.join(g, list(key), "left").withColumn(name, F.concat(F.lit("["), F.coalesce(name, F.lit("")), F.lit("]")))


def json_document(fields: Column, blocks: Mapping[str, Column] | None = None) -> Column:
    """A struct of at least one field as JSON, NULL fields as ``null``, followed by ``blocks``.

    A block is JSON text, and is left out when it is NULL.
    """
    document = F.to_json(fields, {"ignoreNullFields": "false"})
    if not blocks:
        return document
    tail = [F.concat(F.lit(f',"{name}":'), text) for name, text in blocks.items()]
    return F.concat(F.substring(document, F.lit(1), F.length(document) - 1), F.concat_ws("", *tail), F.lit("}"))


def zip_batches(lines: DataFrame, batch_cols: Sequence[str], order_col: str, line_col: str,
                file_name: str = "data.csv", line_sep: str = "\n") -> DataFrame:
    """One zip archive per batch holding one CSV file of the batch's lines in order,
    base64-encoded.  Batches without lines produce no archive."""
    keys = list(batch_cols)

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The lines arrive in order and piece by piece; only the compressed archive is held.
        buffer, count, row = io.BytesIO(), 0, {}
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive, archive.open(file_name, "w", force_zip64=True) as file:
            for pdf in frames:
                row = row or {k: pdf[k].iloc[0] for k in keys}
                file.write("".join(f"{line}{line_sep}" for line in pdf[line_col]).encode("utf-8"))
                count += len(pdf)
        row.update(file_name=file_name, rows=count, archive=base64.b64encode(buffer.getvalue()).decode("ascii"))
        yield pd.DataFrame([row])

    key_types = ", ".join(f"{k} {lines.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_types}, file_name string, rows long, archive string"
    ordered = lines.select(*keys, order_col, line_col).repartition(*keys).sortWithinPartitions(*keys, order_col)
    return ordered.groupBy(*keys).applyInPandas(build, schema)
