"""Spark jobs around Avro containers held as binary cells of staging tables.

Encoding and decoding run in Arrow-batched pandas UDFs, one call per staged
file (a file's records arrive as one array value), so no shuffle is needed and
Python only touches the format itself; validation and projection stay native.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lakehold.sources import avro_codec


@pandas_udf(T.BinaryType())
def encode_container(schema_json: pd.Series, records_json: pd.Series, seed: pd.Series, codec: pd.Series) -> pd.Series:
    """One Avro container per row: the schema embedded, records from their JSON text."""
    out = []
    for s, recs, name, c in zip(schema_json, records_json, seed, codec):
        parsed = [json.loads(r) for r in (recs if recs is not None else [])]
        out.append(avro_codec.write_container(s, parsed, seed=name or "", codec=c or "null"))
    return pd.Series(out)


@pandas_udf(T.ArrayType(T.StringType()))
def decode_records(avro: pd.Series) -> pd.Series:
    """Each record as JSON text: every declared field present, in schema order."""
    out = []
    for data in avro:
        _, recs = avro_codec.read_container(bytes(data))
        out.append([json.dumps(r, ensure_ascii=False) for r in recs])
    return pd.Series(out)


@pandas_udf(T.StringType())
def decode_schema(avro: pd.Series) -> pd.Series:
    return pd.Series([avro_codec.read_schema(bytes(d)) for d in avro])


@pandas_udf(T.StringType())
def decode_json_array(avro: pd.Series) -> pd.Series:
    """The file's records, in order, as one JSON array with nulls written out."""
    out = []
    for data in avro:
        _, recs = avro_codec.read_container(bytes(data))
        out.append(json.dumps(recs, ensure_ascii=False))
    return pd.Series(out)


@pandas_udf(T.StructType([T.StructField("records", T.StringType()), T.StructField("schema", T.StringType())]))
def readable(content: pd.Series) -> pd.DataFrame:
    """Records (one JSON array) and schema of bytes that are an Avro container; null for any other bytes."""
    out = []
    for data in content:
        try:
            schema, recs = avro_codec.read_container(bytes(data)) if data is not None else (None, None)
            out.append((None, None) if recs is None else (json.dumps(recs, ensure_ascii=False), avro_codec.read_schema(bytes(data))))
        except Exception:  # whatever else the bytes are, they aren't Avro
            out.append((None, None))
    return pd.DataFrame(out, columns=["records", "schema"])


def avro_records(staged: DataFrame, avro_col: str = "avro") -> DataFrame:
    """One row per stored record: staged_name, record_pos and record_json."""
    return staged.select(
        "staged_name", F.posexplode(decode_records(F.col(avro_col))).alias("record_pos", "record_json")
    ).withColumn("record_pos", F.col("record_pos").cast("bigint"))


def embedded_fields(avro: Column) -> Column:
    """The embedded schema's ``fields`` array as JSON text."""
    return F.get_json_object(decode_schema(avro), "$.fields")
