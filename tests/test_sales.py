import csv
import datetime as dt
import io

from tidemark.plans import sales
from tidemark.sources.landed import COUNTRY_FILE, load_countries


def test_thirty_day_boundary_and_never_sold(spark):
    as_of = dt.date(2026, 12, 31)
    s = spark.createDataFrame(
        [(1, dt.date(2026, 12, 1), 5.0, 1.0, 10), (2, dt.date(2026, 12, 2), 7.0, 1.0, 10)],
        "sales_agent_id bigint, sales_date date, software_sales double, services_sales double, "
        "sales_commission_percent int").selectExpr(
        "sales_agent_id", "sales_date", "cast(software_sales as decimal(10,2)) software_sales",
        "cast(services_sales as decimal(10,2)) services_sales", "sales_commission_percent")
    agents = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, None, 1)],
                                   "sales_agent_id bigint, sales_agent_name string, "
                                   "sales_territory_id bigint")
    assert [r.sales_agent_id for r in sales.top_agents(s, as_of).collect()] == [2]
    idle = {r.sales_agent_id: r.days_since_last_sale
            for r in sales.days_since_last_sale(s, agents, as_of).collect()}
    assert idle == {3: 9999}


def test_country_csv_quoting(spark):
    # Made-up country lines with quoted commas, doubled quotes and bare NA / none.
    text = ["1,'Aland, North','It''s Hymn',NA,'Polaria','The Republic','Alandic',none",
            "2,'B','',,'Isleholm','B, Kingdom of','Bic','about 2 times'\r"]
    lines = spark.createDataFrame([(COUNTRY_FILE, i + 1, t) for i, t in enumerate(text)],
                                  "file_url string, line_no bigint, line string")
    got = [tuple(r) for r in load_countries(lines).orderBy("country_id").collect()]
    want = []
    for row in csv.reader(io.StringIO("\n".join(t.rstrip("\r") for t in text)), quotechar="'",
                          doublequote=True):
        want.append((int(row[0]), *[v if v != "" else None for v in row[1:]]))
    assert got == want
