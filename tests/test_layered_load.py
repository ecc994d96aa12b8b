"""The layered load on a few landing lines made up for the test, and on a whole table."""

from ledgerlake import catalog
from ledgerlake.plans import layered_load
from ledgerlake.session import workspace

PRODUCTS = ["ProductID,ProductName,Category,ListPrice", '1,"Bike, red",Bikes,10.5', '2,"Bike, red",Other,1', "x,Bad,Bikes,1"]
SALES = ['SO1,1,2020-01-05,Ann,a@x,"Bike, red",2,10.5,1', "SO1,2,2020-01-06,Ann,a@x,Bell,,3,", "", "SO1,3,2020-13-01,Ann,a@x,Bell,1,3,1",
         'SO1,1,2020-01-05,Ann,a@x,"Bike, red",2,10.5,1']


def _lines(spark, files):
    return spark.createDataFrame([(name, i + 1, line) for name, own in files.items() for i, line in enumerate(own)],
                                 "file_name string, line_number bigint, line string")


def test_files_load_once_and_repeats_count_once(spark):
    schema = "layered_load_test"
    catalog.work_schema(spark, schema, workspace(spark, schema))
    files = {"landing/products/products.csv": PRODUCTS, "landing/sales/2020/a.csv": SALES}
    want = {("2020-01", "Bikes", 1, 2, 22.0), ("2020-01", None, 1, None, None)}
    assert {tuple(r) for r in layered_load.load_layers(_lines(spark, files), schema).collect()} == want

    def log():
        return {r.file_name.split("/")[-1]: (r.read, r.skipped, r.quarantined, r.repeated, r.kept)
                for r in spark.table(f"{schema}.load_log").collect()}

    first = {"products.csv": (4, 1, 1, 0, 2), "a.csv": (5, 1, 1, 1, 2)}
    assert log() == first
    # The same files again, and one of them under another name.
    files["landing/sales/2020/b.csv"] = SALES
    assert {tuple(r) for r in layered_load.load_layers(_lines(spark, files), schema).collect()} == want
    assert log() == first | {"b.csv": (5, 1, 1, 3, 0)}
    assert spark.table(f"{schema}.raw_lines").count() == 14
    assert spark.table(f"{schema}.rejected_lines").count() == 3
