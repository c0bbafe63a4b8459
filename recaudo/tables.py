"""Declared layouts of the input tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PHONE_SLOTS_MOBILE = [f"celular{i}" for i in range(1, 11)]
PHONE_SLOTS_LANDLINE = ["fijo1", "fijo2", "fijo3"]
EMAIL_SLOTS = ["email", "email1", "email2"]

PORTFOLIO_COLUMNS = (
    ["identificacion", "cuenta", "cuenta2", "nombrecompleto", "marca", "origen",
     "Mod_init_cta", "descuento", "tipo_pago", "referencia"]
    + PHONE_SLOTS_MOBILE + PHONE_SLOTS_LANDLINE + ["min"] + EMAIL_SLOTS
    + ["fecha_asignacion", "fecha_vencimiento", "fechapromesa",
       "fechagestion_contactodirecto", "customer_type_id", "plan"]
)

HISTORY_COLUMNS = ["archivo", "identificacion", "cuenta", "marca", "origen",
                   "Mod_init_cta", "fecha_asignacion"]

FEED_COLUMNS = [f"col_{i}" for i in range(1, 57)]
SNAPSHOT_COLUMNS = FEED_COLUMNS + ["col_57"]

RETAIL_COLUMNS = ["Identificacion", "Llave", "Nombre", "Credito", "Marca", "Franja",
                  "Telefono1", "Telefono2", "Dias_Mora", "HONORARIO_REAL", "tipo_pago",
                  "PAGO_REAL", "ESTADO_INTERMEDIO_BOT", "ULTIMO_PERFIL_MES"]

MARKS_COLUMNS = ["CUENTA", "CRM_Origen", "Edad_de_Deuda", "POTENCIAL_MARK",
                 "PREPOTENCIAL_MARK", "WRITE_MARK", "TYPE_ID"]

LOGIN_COLUMNS = ["usuario", "nombre", "campana", "fecha", "usuhoraentrada", "usuhorasalida"]

CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("cuenta", T.StringType()),
    T.StructField("telefono", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("fecha_llamada", T.TimestampNTZType()),
    T.StructField("duracion_seg", T.IntegerType()),
])

# Payment layouts: table, account column, amount column, date column, date format, tag.
PAYMENT_LAYOUTS = [
    ("pay_fo", "CUENTA", "PAGO", "FECHA_APLICACION", "yyyy-MM-dd", "FO"),
    ("pay_rr", "Cuenta", "Pago", "Fecha", "dd/MM/yyyy", "RR"),
    ("pay_pyr", "CUSTCODE", "CACHKAMT", "FECHA", "yyyyMMdd", "PYR"),
    ("pay_pyr_asc", "NUMERO_CREDITO", "MONTO_PAGO", "FECHA", "yyyy-MM-dd HH:mm:ss", "PYR_ASC"),
]


def string_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable string columns, as every delimited feed is read."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> DataFrame:
    """Fail early, naming the missing columns, when ``df`` lacks a required column."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
