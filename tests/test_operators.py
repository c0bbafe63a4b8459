"""Examples and properties of the reshaping, ordering, presence and export operators,
on small made-up rows that include the odd cases."""

from pyspark.sql import functions as F
from recaudo.plans import bots, operations
from recaudo.tables import PORTFOLIO_COLUMNS, SNAPSHOT_COLUMNS


def portfolio_rows(spark, rows):
    """Portfolio frame from dicts; unspecified columns are NULL."""
    data = [tuple(r.get(c) for c in PORTFOLIO_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in PORTFOLIO_COLUMNS))


def snapshot_rows(spark, rows):
    data = []
    for acct, day in rows:
        r = {c: None for c in SNAPSHOT_COLUMNS}
        r.update(col_1="1", col_2=acct, col_3="BSCS", col_9="1000", col_13="30", col_57=f"{day}/1/2026")
        data.append(tuple(r[c] for c in SNAPSHOT_COLUMNS))
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS))


def test_chunks_of_three(spark):
    phones7 = {f"celular{i}": f"30000001{i:02d}" for i in range(1, 8)}
    phones11 = {**{f"celular{i}": f"30000002{i:02d}" for i in range(1, 11)}, "fijo1": "6010000100"}
    base = {"tipo_pago": None, "marca": "30", "origen": "BSCS", "Mod_init_cta": "1000", "referencia": "R1"}
    df = portfolio_rows(spark, [{**base, "identificacion": "1", "cuenta": "10", **phones7},
                                {**base, "identificacion": "2", "cuenta": "20", **phones11}])
    out = bots.bot_multi_phone(df).collect()
    sizes = {}
    for r in out:
        filled = sum(1 for c in ("phone_number", "phone_number_2", "phone_number_3") if r[c])
        sizes.setdefault(r["identificacion"], []).append((r["chunk"], filled))
    assert sorted(sizes["1"]) == [(1, 3), (2, 3), (3, 1)]
    assert sorted(sizes["2"]) == [(1, 3), (2, 3), (3, 3)]
    assert [r["pos"] for r in sorted(out, key=lambda r: r["pos"])] == list(range(1, len(out) + 1))


def test_accounts_per_person_sorted_distinct(spark):
    df = portfolio_rows(spark, [{"identificacion": "9", "cuenta": c, "marca": "30"} for c in ["2", "1", "1", "", None]]
                        + [{"identificacion": "8", "cuenta": "5-1", "marca": "castigo"},
                           {"identificacion": "8", "cuenta": "7", "marca": "Castigo"}])
    out = {r[0]: (r[1], r[2]) for r in operations.accounts_per_person(df).collect()}
    assert out == {"9": ("1_;2_", 2), "8": ("51_", 1)}


def test_login_cleanup(spark):
    df = spark.createDataFrame([("u", "n", "c", "2024-01-05 00:00", "08:00,13:00", "12:00, 17:00", None, None),
                                ("u", "n", "c", "2024-01-06", None, None, None, None)],
                               "usuario string, nombre string, campana string, fecha string, usuhoraentrada string, "
                               "usuhorasalida string, path string, outpath_file string")
    out = [tuple(r) for r in operations.login_log_cleanup(df).collect()]
    assert out == [("u", "n", "c", "2024-01-05", "08:00", "17:00"), ("u", "n", "c", "2024-01-06", None, None)]


def test_retail_list_classes_and_benefit(spark):
    from recaudo.plans.retail import retail_ivr_rows
    from recaudo.tables import RETAIL_COLUMNS
    # Made-up retail loans: arrears on the class edges, an excluded profile, a non-holder.
    base = dict(Credito="TARJETA", Marca="M1", Franja="F1", Telefono2=None, HONORARIO_REAL="5000", tipo_pago=None,
                PAGO_REAL="No ha pagado", ESTADO_INTERMEDIO_BOT="CONTACTO", ULTIMO_PERFIL_MES="Promesa")
    rows = [dict(base, Identificacion="1", Llave="RT1", Nombre="Sr. Ana 2", Telefono1="3000000101", Dias_Mora="366"),
            dict(base, Identificacion="2", Llave="RT2", Nombre="Luis", Telefono1="3000000102", Dias_Mora="363"),
            dict(base, Identificacion="3", Llave="RT3", Nombre="Eva", Telefono1="3000000103", Dias_Mora="360",
                 ULTIMO_PERFIL_MES="Reclamacion"),
            dict(base, Identificacion="4", Llave="RT4", Nombre="Noel", Telefono1="3000000104", Dias_Mora="N/A",
                 ESTADO_INTERMEDIO_BOT="USUARIO NO ES TITULAR"),
            dict(base, Identificacion="5", Llave="RT5", Nombre="Ines", Telefono1="3000000101", Dias_Mora="10",
                 HONORARIO_REAL="9000")]
    df = spark.createDataFrame([tuple(r.get(c) for c in RETAIL_COLUMNS) for r in rows],
                               ", ".join(f"{c} string" for c in RETAIL_COLUMNS))
    got = {r["PHONE NUMBER"]: (r["VENDOR LEAD CODE"], r["Tipo de Cliente"], r["Beneficio"], r["NOMBRE"])
           for r in retail_ivr_rows(df).collect()}
    assert got == {"3000000101": ("5", "Honorarios", "Sin Descuento", "INES"),
                   "3000000102": ("2", "Sin clasificar", "Sin Descuento", "LUIS")}
    brigada = retail_ivr_rows(df.filter("Identificacion = '1'"), client_mode="Brigada").collect()
    assert [(r["Beneficio"], r["NOMBRE"]) for r in brigada] == [("Con Descuento", "ANA")]


def test_packed_rows_keep_every_text_and_its_order(spark):
    from itertools import product

    from recaudo.operators.relational import greatest_rows, pack, unpack
    # Control characters made up for this test: the ones that packed rows use themselves.
    texts = [None, "", "\u0000", "\u0001", "\u0002", "\u0002\u0003", "\u0002\u0004a", "\u0003", " ", "a", "a\u0001", "ab", "\u00f1", "\U0001f600"]
    rows = list(product(texts, texts))
    df = spark.createDataFrame(rows, "x string, y string")
    back = unpack(df.select(pack(["x", "y"]).alias("p")).orderBy("p").coalesce(1), "p", ["x", "y"])
    ordered = sorted(rows, key=lambda r: [(v is not None, (v or "").encode()) for v in r])
    assert [tuple(r) for r in back.collect()] == ordered
    best = greatest_rows(df.withColumn("k", F.coalesce("x", F.lit("-"))), ["k"], ["x", "y"]).collect()
    assert {r["k"]: (r["x"], r["y"]) for r in best} == {"-" if x is None else x: (x, "\U0001f600") for x in texts}
