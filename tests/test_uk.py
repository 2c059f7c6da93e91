import uuid
from decimal import Decimal

import pytest

from tidemark.io import checkpoint_root
from tidemark.operators.quality import ConstraintViolation
from tidemark.plans import uk

ADDRESS = ("period int, practice string, practice_name string, address_part1 string, address_part2 string, "
           "address_part3 string, address_part4 string, postcode_full string")
RX = ("sha string, pct string, practice string, bnf_code string, bnf_name string, items bigint, "
      "nic decimal(10,2), act_cost decimal(10,2), quantity bigint, period int")


def addresses(spark, *rows):
    return spark.createDataFrame([(p, a, a, None, None, None, None, "AB1 2CD") for p, a in rows], ADDRESS)


def prescriptions(spark, *rows):
    return spark.createDataFrame([("S", "P", a, "0101011A0XX", "n", 1, None, None, 1, p) for p, a in rows], RX)


@pytest.fixture
def root(spark):
    return f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"


def test_prefix_lookup_fallback(spark):
    codes = spark.createDataFrame([("010101AB0",), ("0202",), ("030303CD0",), ("0303",)],
                                  "chem_sub string")
    bnf = spark.createDataFrame([("010101AB0XXYYZZ",), ("0202999999ZZZZZ",), ("030303CD0ABCDEF",),
                                 ("9999999999AAAAA",)], "bnf_code string")
    got = {r.bnf_code: (r.chem_sub, r.match_length) for r in uk.prefix_lookup(bnf, codes).collect()}
    assert got == {"010101AB0XXYYZZ": ("010101AB0", 9), "0202999999ZZZZZ": ("0202", 4),
                   "030303CD0ABCDEF": ("030303CD0", 9), "9999999999AAAAA": ("*NO_DATA*", 0)}


def test_chemical_dimension_latest_name_and_rejects(spark):
    rows = [(201801, "0101011A0 ", " old name "), (201802, "0101011A0", "NEW NAME"),
            (201803, "0101011A0", None), (201801, "0202", "x" * 41), (201801, "0303", "ok")]
    chem = spark.createDataFrame(rows, "period int, chem_sub string, chemical_name string")
    dim, rejected = uk.chemical_dimension(chem)
    got = {r.chem_sub: (r.sk_chem_sub, r.chemical_name) for r in dim.collect()}
    assert got["*NO_DATA*"] == (1, "*** DATA MISSING IN LOOKUP TBL ***")
    assert got["0101011A0"][1] == "NEW NAME" and "0202" not in got
    assert len({k for k, _ in got.values()}) == len(got)
    assert rejected.count() == 2


def test_address_snapshot_rules(spark):
    # Made-up practice addresses for the test.
    rows = [(201801, "A1 ", "X", None, None, None, None, "AB1 2CD"),
            (201801, "A1", "X", None, None, None, None, "AB1 2CE"),
            (201801, "A2", "Y", None, None, None, None, "N/A"),
            (201801, "A3", "Z", None, None, None, None, "AB12CD")]
    addr = spark.createDataFrame(rows, "period int, practice string, practice_name string, "
                                 "address_part1 string, address_part2 string, address_part3 string,"
                                 " address_part4 string, postcode_full string")
    snap = {r.practice: r for r in uk.address_snapshot(addr).collect()}
    assert set(snap) == {"A1"} and snap["A1"].postcode_full == "AB1 2CE"
    assert snap["A1"].postcode == "AB1"


def test_practice_churn_compares_each_period_with_the_one_before(spark):
    rows = [(202001, "A"), (202001, "B "), (202001, None), (202003, "B"), (202003, "B"), (202003, "C"),
            (202004, "A"), (202004, "B"), (202004, "C"), (202004, " ")]
    found = uk.practice_churn(spark.createDataFrame(rows, "period int, practice string"))
    assert sorted(map(tuple, found.collect())) == [
        (202003, "A", 202001, "vanished"), (202003, "C", 202001, "appeared"), (202004, "A", 202003, "appeared")]


def test_later_loads_keep_every_address_key(spark, root):
    chem = spark.createDataFrame([(201801, "0101011A0", "x")], "period int, chem_sub string, chemical_name string")
    january, february = [(201801, "B"), (201801, "C"), (201801, "C")], [(201802, "A"), (201802, "B")]

    def load(rx, addr):
        fact = uk.load_prescriptions(spark, prescriptions(spark, *rx), addresses(spark, *addr), chem, root, 4)
        return sorted((r.period, r.practice, r.sk_practice_address) for r in fact.collect())

    first = load(january, january)
    second = load(february, february)
    assert [row for row in second if row[0] == 201801] == first and len(second) == 5
    assert len({key for *_, key in second}) == 4
    # January again, without practice C and with a new one; February stays as it is.
    third = load([(201801, "B"), (201801, "D")], [(201801, "B"), (201801, "D")])
    assert third[0] == first[0] and third[2:] == second[3:]
    assert third[1][:2] == (201801, "D") and third[1][2] > max(key for *_, key in second)


def test_fact_joins_addresses_without_a_shuffle(spark, root):
    rows = [(201801, "A"), (201802, "B")]
    chem = spark.createDataFrame([], "period int, chem_sub string, chemical_name string")
    fact = uk.load_prescriptions(spark, prescriptions(spark, *rows), addresses(spark, *rows), chem, root, 4)
    stored = spark.table(uk.table_name(f"{root}/practice_address/version=1"))
    joined = fact.join(stored.hint("merge"), "sk_practice_address")
    assert joined.count() == 2
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_repeated_address_keys_stop_the_load(spark, root):
    rows = [(201801, "A"), (201801, "B")]
    chem = spark.createDataFrame([], "period int, chem_sub string, chemical_name string")
    uk.load_prescriptions(spark, prescriptions(spark, *rows), addresses(spark, *rows), chem, root, 4)
    broken = spark.read.parquet(f"{root}/practice_address/version=1")
    broken.union(broken).write.parquet(f"{root}/practice_address/version=2")
    later = [(201802, "A")]
    with pytest.raises(ConstraintViolation):
        uk.load_prescriptions(spark, prescriptions(spark, *later), addresses(spark, *later), chem, root, 4)
    assert spark.table(uk.table_name(f"{root}/prescriptions")).count() == 2


def test_chemical_loads_extend_the_stored_dimension(spark, root):
    def load(*rows):
        chem = spark.createDataFrame(rows, "period int, chem_sub string, chemical_name string")
        return {r.chem_sub: (r.sk_chem_sub, r.chemical_name) for r in uk.load_chemicals(spark, chem, root).collect()}

    first = load((201801, "B", "old"), (201801, "C", "c"), (201801, "D", None))
    second = load((201801, "B", "ignored: this period is loaded"), (201802, "A", "a"), (201802, "B", "new"))
    assert second["B"] == (first["B"][0], "new") and second["C"] == first["C"]
    assert second["A"][0] > max(key for key, _ in first.values()) and len(second) == 4
    assert load((201802, "A", "again")) == second
    assert spark.read.parquet(f"{root}/chemical_rejects").count() == 1


def test_names_do_not_depend_on_the_order_in_which_periods_load(spark, root):
    rows = [(201801, "B", "old"), (201802, "B", "new"), (201803, "C", "c"), (201801, "C", "z")]
    names = []
    for turn, periods in enumerate([(201801, 201802, 201803), (201803, 201802, 201801)]):
        for period in periods:
            chem = spark.createDataFrame([r for r in rows if r[0] == period],
                                         "period int, chem_sub string, chemical_name string")
            dim = uk.load_chemicals(spark, chem, f"{root}/{turn}")
        names.append({r.chem_sub: r.chemical_name for r in dim.collect()})
    assert names[0] == names[1] == {"B": "new", "C": "c", uk.NO_DATA: uk.NO_DATA_NAME}


def test_a_reload_without_matching_rows_empties_its_period(spark, root):
    rows = [(201801, "A"), (201801, "A"), (201802, "B")]
    chem = spark.createDataFrame([(201801, "0101", "x")], "period int, chem_sub string, chemical_name string")

    def load(rx, addr):
        fact = uk.load_prescriptions(spark, prescriptions(spark, *rx), addresses(spark, *addr), chem, root, 4)
        return sorted((r.period, r.practice) for r in fact.collect())

    assert load(rows, rows) == [(201801, "A"), (201801, "A"), (201802, "B")]
    assert load([(201801, "nowhere")], rows[:1]) == [(201802, "B")]
    assert load(rows[:1], rows[:1]) == [(201801, "A"), (201802, "B")]
    read = uk.read_prescriptions(spark, root).select("practice", "postcode_full", "chem_sub", "chemical_name")
    assert sorted(map(tuple, read.collect())) == [("A", "AB1 2CD", "0101", "x"), ("B", "AB1 2CD", "0101", "x")]


def test_a_broken_row_refuses_its_whole_period(spark, root):
    first = prescriptions(spark, (201801, "A"), (201801, "A"), (201802, "B"))
    assert {r.period: r.violations for r in uk.gated_load(spark, first, root, 1).collect()} == {201801: 0, 201802: 0}
    second = prescriptions(spark, (201801, "A"), (201801, "TOO LONG"), (201801, " "), (201802, "C"), (201803, None))
    report = {r.period: r.violations for r in uk.gated_load(spark, second, root, 2).collect()}
    assert report == {201801: 2, 201802: 0, 201803: 1}
    fact = spark.read.parquet(f"{root}/prescriptions")
    assert sorted((r.period, r.practice, r.delivery) for r in fact.collect()) == [
        (201801, "A", 1), (201801, "A", 1), (201802, "C", 2)]
    marks = spark.read.parquet(f"{root}/loaded_periods").collect()
    assert sorted((r.delivery, r.period) for r in marks) == [(1, 201801), (1, 201802), (2, 201802)]


def test_excess_over_the_median_price(spark):
    rows = [("S", "P", practice, "X ", "n", 1, None, cost, quantity, 201801)
            for practice, cost, quantity in [("A", 1, 1), ("B", 4, 2), ("B ", 4, 2), ("C", 9, 3), ("D", 5, 0), ("E", None, 1)]]
    found = uk.excess_cost(spark.createDataFrame([(*r[:7], r[7] and Decimal(r[7]), *r[8:]) for r in rows], RX))
    assert sorted((r.practice, r.act_cost, r.excess_cost) for r in found.collect()) == [("A", 1, 0), ("B", 8, 0), ("C", 9, 3)]
