"""Options of the jobs: due date, channel, discount modes, phone class, part counts, encodings."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from recaudo.plans import bots, campaigns
from recaudo.spec import CampaignSpec
from recaudo.tables import read_table


@pytest.fixture(scope="module")
def portfolio(spark):
    import os
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "portfolio")


def test_due_date_keeps_one_day(spark, portfolio):
    day = date(2026, 1, 10)
    rows = campaigns.sms_campaign_filters(portfolio, CampaignSpec(due_date=day))
    expected = campaigns.campaign_accounts(portfolio).filter(F.trim("fecha_vencimiento") == "2026-01-10")
    assert rows.count() == expected.count() > 0


def test_channel_and_discount_modes(spark, portfolio):
    flash = campaigns.sms_campaign(portfolio, CampaignSpec(channel="SMS_FLASH"))
    assert {r[0] for r in flash.select("Canal").distinct().collect()} == {"SMS_FLASH"}
    every = campaigns.sms_campaign_filters(portfolio).count()
    with_d = campaigns.sms_campaign_filters(portfolio, CampaignSpec(discount_mode="Con Descuento"))
    without = campaigns.sms_campaign_filters(portfolio, CampaignSpec(discount_mode="Sin Descuento"))
    assert with_d.filter(~F.col("has_discount")).count() == 0 and without.filter("has_discount").count() == 0
    assert with_d.count() + without.count() == every


def test_phone_class_limits_bot_phones(spark, portfolio):
    rows = bots.bot_single_rows(portfolio, CampaignSpec(phone_class="Fijo")).collect()
    assert rows and all(6010000009 <= int(r["CELULAR"]) <= 6089999999 for r in rows)
