"""Worked examples of the column rules, including boundary and dirty values."""

from datetime import datetime

from pyspark.sql import functions as F

from recaudo.functions import money, phones
from recaudo.functions.email import email_channel, email_rejected, normalize_email, scrub_email
from recaudo.functions.stages import classify_stage, client_type, refine_stage, segment_by_parity
from recaudo.functions.text import clean_account, clean_name
from recaudo.plans.lines import area_code


def one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_mobile_range_edges(spark):
    got = one(spark, ["3000000008", "3000000009", "3599999999", "3600000000", "NO TIENE", None, "3001234567.0"],
              lambda c: phones.in_range(c, phones.MOBILE_RANGE))
    assert got == [False, True, True, False, False, None, False]


def test_phone_type_never_both(spark):
    got = one(spark, ["3000000009", "6010000009", "6089999999", "6090000000", "0000000000"], phones.phone_type)
    assert got == ["MOVIL", "FIJO", "FIJO", None, None]


def test_clean_account(spark):
    assert one(spark, ["1.234-5"], lambda c: clean_account(c)) == ["1.2345"]
    assert one(spark, ["1.234-5"], lambda c: clean_account(c, ".-")) == ["12345"]


def test_clean_name_examples(spark):
    # Made-up names with the honorifics, padding and stray characters of delivered files.
    raw = ["Sra. Ana  Paz", "Israel", "SR(A) JUAN  PEREZ ", "señor luis", "SR/SRA Maria", "*SR. Pedro#",
           "Pablo Sr.", None, "  ", "Ñandu Srta"]
    got = one(spark, raw, lambda c: clean_name(c))
    assert got == ["ANA PAZ", "ISRAEL", "JUAN PEREZ", "LUIS", "MARIA", "PEDRO", "PABLO", None, "", "ÑANDU SRTA"]


def test_clean_name_strict(spark):
    # Made-up names with the mis-decoded Ñ and stray characters of delivered files.
    raw = ["MUÃ‘OZ ¡Pedro! 123", "Señora Peña_Ruiz", "{Ana}+ sr"]
    got = one(spark, raw, lambda c: clean_name(c, strict=True))
    assert got == ["MUNOZ PEDRO", "PENARUIZ", "ANA"]


def test_clean_name_idempotent(spark):
    raw = ["S.R. JUAN", "#SR JUAN", "SR SR SR ANA", "Sr.Ana", "SEÑOR(A). X", "SR1 JUAN"]
    once = one(spark, raw, lambda c: clean_name(c, strict=True))
    twice = one(spark, once, lambda c: clean_name(c, strict=True))
    assert once == twice
    once = one(spark, raw, lambda c: clean_name(c))
    assert one(spark, once, lambda c: clean_name(c)) == once


def test_discount_examples(spark):
    df = spark.createDataFrame([("100000", d) for d in ["30", "90", "N/A", "30%", None, "0", "0%", " 40 ", "12.5",
                                                        "100", "-10", "abc", "150"]], "b string, d string")
    bal = money.parse_decimal(F.col("b"))
    got = [r[0] for r in df.select(money.apply_discount(bal, money.discount_pct(F.col("d")))).collect()]
    assert got == [70000, 10000, 100000, 70000, 100000, 100000, 100000, 60000, 87500, 0, 100000, 100000, 100000]


def test_truncation_and_money(spark):
    got = one(spark, ["12.999", "-12.5", " 7 ", "N/A", "", "1e3"],
              lambda c: money.truncate_amount(money.parse_decimal(c)))
    assert got == [12, -12, 7, None, None, 1000]
    df = spark.createDataFrame([(1234567,), (0,)], "v long")
    assert [r[0] for r in df.select(money.format_money(F.col("v"))).collect()] == ["$ 1,234,567", "$ 0"]


def test_debt_bands(spark):
    df = spark.createDataFrame([(v,) for v in [20000, 20001, 2000000, 2000001, None, -5]], "v long")
    got = [r[0] for r in df.select(money.debt_band(F.col("v"))).collect()]
    assert got == ["1 Menos a 20 mil", "2 Entre 20 a 50 mil", "9 Entre 1 a 2 millones", "9.1 Mayor a 2 millones",
                   None, "1 Menos a 20 mil"]


def test_stage_first_match_wins(spark):
    rows = [("SGA", "Y", "N", "Y", "N", "30"), ("BSCS", "N", "Y", "N", "N", "60"), ("OTRO", "Y", "N", "N", "N", "90"),
            ("RR", "N", "N", "N", "Y", "120"), ("RR", "y", None, "N", "Y", "150"), ("ASCARD", None, None, "Y", None, "0")]
    df = spark.createDataFrame(rows, "s string, p string, pp string, w string, d string, age string")
    stage = classify_stage(F.col("s"), F.col("p"), F.col("pp"), F.col("w"), F.col("d"), F.col("age"))
    assert [r[0] for r in df.select(stage).collect()] == ["Churn", "Prepotencial", "90", "Potencial a Castigar",
                                                          "150", "Castigo"]


def test_refine_stage(spark):
    rows = [("150", "RR", None), ("Prepotencial", "BSCS", "PrePotencial Convergente Pyme_2"),
            ("Prepotencial", "RR", "PrePotencial Convergente Pyme_2"), ("210", "SGA", None)]
    df = spark.createDataFrame(rows, "st string, s string, c string")
    got = [r[0] for r in df.select(refine_stage(F.col("st"), F.col("s"), F.col("c"))).collect()]
    assert got == ["120 - 180", "Prepotencial Especial", "Prepotencial", "210"]


def test_segment_and_client_type(spark):
    assert one(spark, ["80", "81", None, "x", " 84 "], segment_by_parity) == [
        "Personas", "Negocios", "Negocios", "Negocios", "Personas"]
    assert one(spark, ["360", "361", "365", "366", None, "N/A"], client_type) == [
        "Honorarios", "Sin clasificar", "Sin clasificar", "Brigada", "Honorarios", "Honorarios"]


def test_email_rules(spark):
    # Made-up addresses, including placeholder and mistyped ones.
    raw = ["A@Example.com ", "notiene@example.com", "abc", "x@gamil.com", "a@b.com,c@d.com", "sin segmento", None,
           "pendienteporcrearclaro@x.com"]
    addr = one(spark, raw, normalize_email)
    rejected = one(spark, addr, lambda c: email_rejected(c))
    assert rejected == [False, True, True, True, False, True, True, True]
    assert one(spark, ["a@x.com", "a@x.com,b@y.com"], email_channel) == ["EMAIL", "DELIMITAR"]
    assert one(spark, ["x@gmail.com", "x@correoxclaro.com", "correo.claro@x.com"],
               lambda c: email_rejected(c)) == [False, False, True]


def test_scrub_email(spark):
    # Made-up address slots with list numbering and placeholders.
    raw = ["1. Ana@X.com ", "NoTiene", "a#b&c@d.com;", None, "12.abc@x.com"]
    assert one(spark, raw, scrub_email) == ["ana@x.com", "0", "abc@d.com", None, "12.abc@x.com"]


def test_area_codes(spark):
    assert one(spark, ["VALLE", "BOGOTA", "LIMA", None, "valle"], area_code) == ["2", "1", None, None, None]


def test_send_stamps():
    from recaudo.functions.dates import send_stamps, stamp
    s = send_stamps(datetime(2026, 2, 1, 9, 5))
    assert stamp(datetime(2026, 2, 1, 9, 5)) == "20260201_0905"
    assert set(s) == {"Hora_Envio", "Hora_Real", "Fecha_Envio"}


def test_plan_filter(spark, sf001):
    from recaudo.plans.campaigns import sms_campaign_filters
    from recaudo.spec import CampaignSpec
    from recaudo.tables import read_table
    portfolio = read_table(spark, sf001, "portfolio")
    some_plan = portfolio.filter(F.col("plan").isNotNull()).first()["plan"]
    rows = sms_campaign_filters(portfolio.filter(F.col("plan") == some_plan), CampaignSpec())
    assert sms_campaign_filters(portfolio, CampaignSpec(plan=some_plan)).count() == rows.count()
