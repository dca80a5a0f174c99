"""Streaming reports over arriving files, across a restart. The rows are made up for the tests."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from idrecon.policy import ReviewPolicy
from idrecon.sources.schemas import DIRECTORY_RAW
from idrecon.streaming import decisions as D
from idrecon.streaming import directory as S
from idrecon.streaming import live as V

POLICY = ReviewPolicy()


def account(sam, email, name="Ann Lee", logon="1/2/2026 1:00:00 PM"):
    given, surname = name.split(" ")
    row = dict(sam_account_name=sam, enabled="True", given_name=given, surname=surname, email_address=email,
               member_of="Staff", last_logon_date=logon, distinguished_name=f"CN={sam}")
    return tuple(row.get(f) for f in DIRECTORY_RAW.fieldNames())


def test_ingest_survives_restart_and_counts_repeats_once(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, p) for p in ("source", "out", "ckpt"))
    first = [account("alee", "ann@x.example"), account("bo", "bo@x.example", "Bo Chan"),
             account("SamAccountName", "EmailAddress", "Given Name")]
    second = [account("alee", "ann@x.example"), account("cy", "cy@x.example", "Cy Diaz", logon="never")]
    spark.createDataFrame(first, DIRECTORY_RAW).coalesce(1).write.mode("append").parquet(source)
    S.start_directory_ingest(S.directory_stream(spark, source, 1), out, ckpt, POLICY).awaitTermination()
    spark.createDataFrame(second, DIRECTORY_RAW).coalesce(1).write.mode("append").parquet(source)
    S.start_directory_ingest(S.directory_stream(spark, source, 1), out, ckpt, POLICY).awaitTermination()
    rows = spark.read.parquet(f"{out}/rows").drop("batch")
    assert sorted(r.sam for r in rows.collect()) == ["alee", "bo", "cy"]
    rejected = sorted((r.reason, r.column) for r in spark.read.parquet(f"{out}/rejected").collect())
    assert rejected == [("bad_timestamp", "last_logon_date"), ("echoed_header", None)]


def people(spark):
    roster = spark.createDataFrame(
        [("ann lee", "ann@x.example"), ("bo chan", "bo@old.example"), ("bo chan", None)], "name string, email string")
    sheet = spark.createDataFrame([("bo chan", "bo@staff.example"), ("cy diaz", "cy@staff.example")], "name string, email string")
    return roster, sheet


def arrive(spark, source, rows):
    spark.createDataFrame(rows, DIRECTORY_RAW).coalesce(1).write.mode("append").parquet(source)


def test_unowned_stream_reports_each_login_once(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, p) for p in ("source", "out", "ckpt"))
    for rows in ([account("alee", "ann@x.example"), account("zz", "zz@x.example", "Zed Zee")],
                 [account("zz", "zz@x.example", "Zed Zee"), account("yy", None, "Yan Yu")]):
        arrive(spark, source, rows)
        live = V.LiveReport(out, *people(spark), V.unowned_accounts, POLICY)
        live.start(S.directory_stream(spark, source, 1), ckpt).awaitTermination()
    assert [r.sam for r in live.rows().collect()] == ["zz"]


def test_reports_take_rows_back_when_the_owner_turns_up(spark, scratch):
    roster, sheet = people(spark)
    roster = roster.where("email IS NOT NULL")
    unowned = V.LiveReport(os.path.join(scratch, "unowned"), roster, sheet, V.unowned_accounts, POLICY)
    stale = V.LiveReport(os.path.join(scratch, "stale"), roster, sheet, V.stale_logons(POLICY), POLICY)
    # Bo's own mailbox is on no account yet, so the role sheet's mailbox makes him the owner of bo1.
    batches = [[account("bo1", "bo@staff.example", "Bo Chan")], [account("bo2", "bo@old.example", "Bo Chan")],
               [account("bo1", "bo@staff.example", "Bo Chan")]]
    seen = []
    for number, rows in enumerate(batches):
        raw = spark.createDataFrame(rows, DIRECTORY_RAW)
        for report in (unowned, stale):
            report.add(raw, number)
            report.add(raw, number)  # replayed after a stop
        seen.append(([r.sam for r in unowned.rows().collect()], [r.sam for r in stale.rows().collect()]))
    assert seen == [([], ["bo1"]), (["bo1"], ["bo2"]), (["bo1"], ["bo2"])]


def test_exports_of_either_encoding_arrive_in_turn(spark, scratch):
    source, raw, out = (os.path.join(scratch, p) for p in ("source", "raw", "out"))
    os.mkdir(source)
    files = [("utf-8", "sam_account_name,given_name,surname,email_address\nzoe,Zoë,Łuk,z@x.example\n\n"),
             ("windows-1252", 'email_address,surname,sam_account_name,given_name\n"b@x.example","O’Neil, Jr",bo,Béa\n'),
             ("utf-8", "email_address,surname,sam_account_name,given_name\nz@x.example,Łuk,zoe,Zoë\n")]
    for number, (encoding, text) in enumerate(files):
        with open(f"{source}/{number}.csv", "w", encoding=encoding) as file:
            file.write("#TYPE User\n" + text)
        S.start_export_reader(spark, source, raw, os.path.join(scratch, "a")).awaitTermination()
        S.start_directory_ingest(S.directory_stream(spark, raw), out, os.path.join(scratch, "b"), POLICY).awaitTermination()
    assert sorted((r.sam, r.name, r.email) for r in spark.read.parquet(f"{out}/rows").collect()) == [
        ("bo", "béa o’neil, jr", "b@x.example"), ("zoe", "zoë łuk", "z@x.example")]


def test_a_decision_rewrites_one_part_and_keeps_earlier_masters(spark, scratch):
    columns = "name string, email string, sam string, title string, member_of string"
    master = spark.createDataFrame([(f"p{i}", f"p{i}@x.example", f"s{i}", None, None) for i in range(200)], columns)
    directory = master.withColumn("sam", F.concat("sam", F.lit("x")))
    source, ckpt = os.path.join(scratch, "source"), os.path.join(scratch, "ckpt")
    for sam in ("s7x", "s8x", "gone"):
        spark.createDataFrame([("P7", sam)], "name string, sam_account_name string").write.mode("append").parquet(source)
        D.start_master_merge(D.decision_stream(spark, source), master, directory, scratch, ckpt).awaitTermination()
    merged = D.master_versions(spark, scratch, master)
    owned = [sorted(r.sam for r in merged.read(v).where("name = 'p7'").collect()) for v in merged.versions()]
    assert owned == [["s7"], ["s7x"], ["s7x", "s8x"], ["s7x", "s8x"]]
    assert [merged.read(v).count() for v in merged.versions()] == [200, 200, 201, 201]
    assert len(glob.glob(f"{scratch}/master/rows/version=0/part=*")) == 1
