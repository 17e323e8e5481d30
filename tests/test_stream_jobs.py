"""Streamed decoding and settlement end equal to their batch versions, across restarts."""

import os

import pyarrow.parquet as pq
from support import data_dir, normalise, spark_rows

from lossguard.operators.checks import decoded_checks, rejected_checks
from lossguard.operators.wallet import settled_rounds
from lossguard.schemas import LOSS_CHECK_MESSAGES, WALLET_TRANSACTIONS
from lossguard.sources.streams import file_stream
from lossguard.sources.tables import MonitorTables
from lossguard.streaming.checks import CheckDecoderStream
from lossguard.streaming.settle import RoundSettlementStream


def _split(table_path, target, parts, order_by):
    table = pq.read_table(table_path).sort_by(order_by)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(target, f"part-{i:03d}.parquet"))
    return sorted(os.path.join(target, f) for f in os.listdir(target))


def _run_twice(spark, job, staged, source, schema):
    os.link(staged[0], os.path.join(source, "first.parquet"))
    job.start(file_stream(spark, source, schema, 1), availableNow=True).awaitTermination()
    for i, path in enumerate(staged[1:]):
        os.link(path, os.path.join(source, f"next-{i}.parquet"))
    job.start(file_stream(spark, source, schema, 1), availableNow=True).awaitTermination()


def test_stream_settlement_equals_batch_settlement(spark, scratch_dir):
    base = data_dir("odd")
    staged_dir, source = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "in")
    os.makedirs(staged_dir)
    os.makedirs(source)
    staged = _split(os.path.join(base, "wallet_transactions.parquet"), staged_dir, 3, "transaction_date")
    job = RoundSettlementStream(os.path.join(scratch_dir, "settle"))
    _run_twice(spark, job, staged, source, WALLET_TRANSACTIONS)
    expected = spark_rows(settled_rounds(MonitorTables(spark, base).wallet))
    assert normalise(spark_rows(job.rounds(spark))) == normalise(expected)


def test_stream_decoding_equals_batch_decoding(spark, scratch_dir):
    base = data_dir("odd")
    staged_dir, source = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "in")
    os.makedirs(staged_dir)
    os.makedirs(source)
    staged = _split(os.path.join(base, "loss_check_messages.parquet"), staged_dir, 3, "timestamp")
    job = CheckDecoderStream(os.path.join(scratch_dir, "decode"))
    _run_twice(spark, job, staged, source, LOSS_CHECK_MESSAGES)
    t = MonitorTables(spark, base)
    assert normalise(spark_rows(job.checks(spark))) == normalise(spark_rows(decoded_checks(t.messages)))
    assert normalise(spark_rows(job.quarantine(spark))) == normalise(spark_rows(rejected_checks(t.messages)))


def test_decoder_batches_are_written_once(spark, scratch_dir):
    from lossguard.operators.checks import classify_for_stream

    t = MonitorTables(spark, data_dir("sf0.001"))
    job = CheckDecoderStream(os.path.join(scratch_dir, "decode"))
    batch = classify_for_stream(t.messages).dropDuplicates(["topic", "partition", "offset"])
    job.process(batch, 0)
    first = job.checks(spark).count()
    job.process(batch, 0)  # the same batch again, as after a retry
    assert job.checks(spark).count() == first == decoded_checks(t.messages).count()
