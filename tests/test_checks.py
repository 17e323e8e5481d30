"""Decoding, validation and the latest check per key."""

import datetime as dt

import pytest
from builders import DAY, message, messages

from lossguard.operators.checks import classify_messages
from lossguard.operators import checks as C


def _reasons(spark, raws):
    rows = [message(None, None, key="k", offset=i, raw=r) for i, r in enumerate(raws)]
    out = C.classify_messages(messages(spark, rows)).orderBy("offset").collect()
    return [r.reason for r in out], out


def test_rejection_reasons(spark):
    # Made-up malformed payloads, one per rejection reason.
    raws = [
        '{"individualTaxNumber":"1","checkDateTime":"2024-01-02 20:00:00"}',
        '{"checkDateTime":"2024-01-02 20:00:00","x":{"deep":[1,2,3]},"individualTaxNumber":"1"}',
        '{bad', '', 'null', '[{"individualTaxNumber":"1","checkDateTime":"2024-01-02 20:00:00"}]',
        '{"individualTaxNumber":"1"}', '{"individualTaxNumber":"1","checkDateTime":null}',
        '{"individualTaxNumber":"1","checkDateTime":"2024-01-02T20:00:00"}',
        '{"individualTaxNumber":"1","checkDateTime":"2024-01-02 20:00:00.5"}',
        '{"individualTaxNumber":"1","checkDateTime":"2024-02-30 20:00:00"}',
        '{"individualTaxNumber":"1","checkDateTime":"2024-01-02 24:00:00"}',
        '{"individualTaxNumber":"1","checkDateTime":12345}',
        '{"checkDateTime":"2024-01-02 20:00:00"}',
    ]
    reasons, rows = _reasons(spark, raws)
    assert reasons == [None, None, "bad_json", "bad_json", "bad_json", "bad_json", "missing_time",
                       "missing_time", "bad_time", "bad_time", "bad_time", "bad_time", "bad_time", None]
    assert rows[0].check_date_time == dt.datetime(2024, 1, 2, 20, 0, 0)
    assert rows[13].individual_tax_number is None


def test_null_value_is_rejected(spark):
    rows = [(b"k", None, "loss-check-events", 0, 1, DAY)]
    out = C.rejected_checks(messages(spark, rows)).collect()
    assert [(r.reason, r.raw_value) for r in out] == [("null_value", None)]


def test_tax_number_is_kept_exactly_as_sent(spark):
    # Made-up tax numbers with a space, lost zeros and full-width digits.
    raws = ['{"individualTaxNumber":"0042 ","checkDateTime":"2024-01-02 20:00:00"}',
            '{"individualTaxNumber":"42","checkDateTime":"2024-01-02 20:00:00"}',
            '{"individualTaxNumber":"０４２","checkDateTime":"2024-01-02 20:00:00"}']
    _, rows = _reasons(spark, raws)
    assert [r.individual_tax_number for r in rows] == ["0042 ", "42", "０４２"]


def test_copies_count_once_and_decoded_plus_rejected_cover_every_position(spark):
    good = message("1", "2024-01-02 20:00:00", offset=1)
    bad = message(None, None, key="k", offset=2, raw="{bad")
    df = messages(spark, [good, good, bad, bad])
    assert C.decoded_checks(df).count() == 1
    assert C.rejected_checks(df).count() == 1


def test_strict_mode_fails_the_run(spark):
    df = messages(spark, [message("1", "2024-01-02 20:00:00", offset=1),
                          message(None, None, key="k", offset=2, raw="[1]")])
    with pytest.raises(Exception, match="invalid check message"):
        C.valid_checks(df, strict=True).collect()
    assert C.valid_checks(df).count() == 1


def test_latest_check_per_key(spark):
    rows = [
        message("A", "2024-01-02 10:00:00", key="k", offset=1),
        message("A", "2024-01-02 12:00:00", key="k", offset=2),
        message("A", "2024-01-02 11:00:00", key="k", offset=3),
        # a NULL key forms one group; the later check's person wins
        message("A", "2024-01-02 10:00:00", key=None, offset=4),
        message("B", "2024-01-02 11:00:00", key=None, offset=5),
        # equal check times: lowest partition, then offset
        message("C", "2024-01-02 09:00:00", key="t", partition=1, offset=6),
        message("D", "2024-01-02 09:00:00", key="t", partition=0, offset=9),
        message("E", "2024-01-02 09:00:00", key="t", partition=0, offset=7),
    ]
    out = {r.message_key: r for r in C.latest_checks(messages(spark, rows)).collect()}
    assert out["k"].check_date_time == dt.datetime(2024, 1, 2, 12)
    assert out[None].individual_tax_number == "B"
    assert out["t"].individual_tax_number == "E"


def test_late_checks_are_decided_in_their_own_arrival_batch(spark):
    late = message("A", "2024-01-02 12:00:00", key="k", offset=1, appended=dt.datetime(2024, 1, 2, 12, 0, 1))
    later_batch = message("A", "2024-01-02 10:00:00", key="k", offset=2, appended=dt.datetime(2024, 1, 2, 12, 0, 15))
    out = C.latest_checks_per_batch(messages(spark, [late, later_batch])).orderBy("batch_start").collect()
    assert [(r.batch_start, r.check_date_time.hour) for r in out] == [
        (dt.datetime(2024, 1, 2, 12, 0, 0), 12), (dt.datetime(2024, 1, 2, 12, 0, 10), 10)]


def test_key_payload_mismatches(spark):
    rows = [message("A", "2024-01-02 10:00:00", key="A", offset=1),
            message("A", "2024-01-02 10:00:00", key=None, offset=2),
            message("A", "2024-01-02 10:00:00", key="a", offset=3),
            message(None, None, key="B", offset=4, raw='{"checkDateTime":"2024-01-02 10:00:00"}')]
    kinds = sorted((r.offset, r.kind) for r in C.key_payload_mismatches(messages(spark, rows)).collect())
    assert kinds == [(2, "null_key"), (3, "different"), (4, "null_tax")]


def test_text_after_the_object_or_the_time_is_rejected(spark):
    # Message values made up for the test.
    good = '{"individualTaxNumber": "0000000001", "checkDateTime": "2025-03-01 10:00:00"}'
    values = [good, f" {good} ", f"{good} trailing", good + good, f"{good},{good}", good + "]", f"[{good}]",
              good.replace('00"}', '00\\n"}')]
    rows = [("t", 0, i, None, value.encode(), dt.datetime(2025, 3, 1)) for i, value in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    valid = classify_messages(messages).where("valid").select("offset").collect()
    assert sorted(r.offset for r in valid) == [0, 1]
