"""Alert outputs: ids, message bodies, headers, history rows, risk scores."""

import json
import re
from decimal import Decimal

import pytest
from support import data_dir

from lossguard.operators.alerts import alert_messages, alert_messages_with_headers, history_rows
from lossguard.operators.evaluate import alert_rows
from lossguard.plans import monitor, reports
from lossguard.sources.tables import MonitorTables

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-8[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


@pytest.fixture(scope="module")
def alerts(spark):
    return monitor.decide_loss_alerts(MonitorTables(spark, data_dir("sf0.01"))).collect()


def test_alert_ids_are_uuid_shaped_unique_and_stable(spark, alerts):
    ids = [a.event_id for a in alerts]
    assert ids and all(UUID.match(i) for i in ids)
    assert len(set(ids)) == len(ids)
    again = {a.event_id for a in monitor.decide_loss_alerts(MonitorTables(spark, data_dir("sf0.01"))).collect()}
    assert again == set(ids)


def test_message_body_shape(spark, alerts):
    df = spark.createDataFrame(alerts)
    for row in alert_messages(df).collect():
        body = json.loads(row.value, parse_float=Decimal)
        assert list(body) == ["eventId", "individualTaxNumber", "amount", "fromDateTime", "toDateTime"]
        assert row.key == body["individualTaxNumber"] and row.event_id == body["eventId"]
        assert body["amount"] < 0 and re.search(r'"amount":-\d+\.\d{2},', row.value)
        assert re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", body["fromDateTime"])
        assert " " not in row.value.replace(body["fromDateTime"], "").replace(body["toDateTime"], "")


def test_headers_carry_the_alert_id(spark, alerts):
    df = spark.createDataFrame(alerts)
    for row in alert_messages_with_headers(df).collect():
        headers = {h.key: bytes(h.value).decode() for h in row.headers}
        assert headers["eventId"] == row.event_id
        assert row.topic == "threshold-events"


def test_history_rows_store_the_loss_as_a_positive_amount(spark, alerts):
    df = spark.createDataFrame(alerts)
    rows = {r.event_id: r for r in history_rows(df).collect()}
    for a in alerts:
        assert rows[a.event_id].loss_amount == -a.amount
        assert rows[a.event_id].to_date_time == a.to_date_time


def test_risk_scores_agree_with_the_decision(spark):
    base = data_dir("sf0.01")
    scores = reports.loss_risk_scores(spark, base).collect()
    alerted = {r.individual_tax_number for r in reports.latest_round_loss_alerts(spark, base).collect()}
    assert {s.individual_tax_number for s in scores if s.risk_band == "breach"} == alerted
    for s in scores:
        assert s.risk_score >= 0
        if s.risk_band == "low":
            assert s.risk_score < 0.8 and not s.breach


def test_risk_bands_predict_next_day_alerts_on_held_out_days(spark):
    import datetime as dt

    from lossguard.operators import profile, trailing

    t = MonitorTables(spark, data_dir("sf0.01"))
    alerts = trailing.continuous_loss_alerts(t.ledger, t.limits).collect()
    counts = {"low": [0, 0], "other": [0, 0]}
    for day in (10, 15, 20):
        as_of = dt.datetime(2025, 3, day)
        following = {a.individual_tax_number for a in alerts if as_of < a.alert_at <= as_of + dt.timedelta(days=1)}
        for s in profile.risk_scores_as_of(t.ledger, t.limits, t.history, as_of).collect():
            band = "low" if s.risk_band == "low" else "other"
            counts[band][0] += s.individual_tax_number in following
            counts[band][1] += 1
    low_rate = counts["low"][0] / counts["low"][1]
    other_rate = counts["other"][0] / counts["other"][1]
    assert other_rate > 2 * low_rate


def test_alerts_of_one_key_on_two_days_have_different_ids(spark):
    day = alert_rows(spark.sql("""
        SELECT 'k' AS message_key, '1' AS individual_tax_number, t AS check_date_time, -5.00 AS net_amount,
               t AS from_date_time, t AS to_date_time, true AS breach
        FROM VALUES (TIMESTAMP'2024-01-02 10:00:00'), (TIMESTAMP'2024-01-03 10:00:00') AS days(t)"""), "batch")
    assert day.select("event_id").distinct().count() == 2
