"""CSV loading: positional binding, quoting, line ends, bad fields and clock times."""

import os

from pyspark.sql import functions as F

from slicewise.operators.prepare import lines_by_cutoff
from slicewise.operators.quality import unknown_customers
from slicewise.plans.marts import export_csv
from slicewise.sources.csv_files import load_csv, load_export, load_records, load_summary, record_summary


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_menu_file_with_mark_mixed_line_ends_and_quotes(spark, scratch):
    # Made-up menu rows for the test; the header repeats a column name as the
    # original export did, and binding is by position.
    path = _write(
        scratch,
        "menu.csv",
        b"\xef\xbb\xbfitem_id,sku,item_name,item_cat,item_size,item_cat\r\n"
        b'x77,ZZ-1,"Lamp, green",Testware,Tiny,3.05\n'
        b'x78,ZZ-2,"Say ""hi""",Testware,Huge,6.40\r\n'
        b"x79,ZZ-3,Plain,Testware,Tiny,abc\n"
        b"x80,short\n"
        b",,,,,\n",
    )
    rows = {r.item_id: r for r in load_csv(spark, path, "menu_items").collect()}
    assert rows["x77"].item_name == "Lamp, green"
    assert str(rows["x77"].item_price) == "3.05"
    assert rows["x78"].item_name == 'Say "hi"'
    assert rows["x77"].load_error is None and rows["x78"].load_error is None
    assert rows["x79"].item_price is None
    assert rows["x79"].load_error == "bad value in item_price"
    assert rows["x80"].load_error == "malformed line"
    assert rows[None].load_error == "blank line"
    summary = load_summary({"menu_items": load_csv(spark, path, "menu_items")}).collect()
    assert [(r.table_name, r.rows_loaded, r.rows_rejected) for r in summary] == [("menu_items", 2, 3)]


def test_shift_clock_times_become_seconds(spark, scratch):
    path = _write(
        scratch,
        "shifts.csv",
        b"shift_id,day_of_week,start_time,end_time\n"
        b"t1,Sunday,6:15:00,11:45:00\n"
        b"t2,Sunday,19:05:00,0:00:00\n"
        b"t3,Monday,22:30,24:00:00\n"
        b"t4,Monday,25:00:00,1:00:00\n",
    )
    got = {r.shift_id: (r.start_time, r.end_time, r.load_error) for r in load_csv(spark, path, "shifts").collect()}
    assert got["t1"] == (22500, 42300, None)
    assert got["t2"] == (68700, 0, None)
    assert got["t3"] == (81000, 0, None)
    assert got["t4"] == (None, 3600, "bad value in start_time")


def test_integer_money_rounds_half_away_from_zero(spark, scratch):
    path = _write(
        scratch,
        "staff.csv",
        b"staff_id,first_name,last_name,position,hourly_rate,employment_type,max_hours_per_week\r\n"
        b"st1,Ann,Lee,Chef,17.5,Full-Time,40\r\n"
        b"st2,Bo,Kim,Driver,16.49,Part-Time,20\r\n",
    )
    exact = {r.staff_id: str(r.hourly_rate) for r in load_csv(spark, path, "staff").collect()}
    whole = {r.staff_id: str(r.hourly_rate) for r in load_csv(spark, path, "staff", integer_money=True).collect()}
    assert exact == {"st1": "17.50", "st2": "16.49"}
    assert whole == {"st1": "18.00", "st2": "16.00"}


def test_export_and_load_are_inverse(spark, scratch):
    # Made-up order lines with blanks, quotes, commas and a line break in text.
    lines = spark.createDataFrame(
        [
            ("ORD_1", "2024-01-02 10:00:00", "x77", 2, " Y", 7, 7, "sh0001"),
            ("ORD_2", 'bad "time", really', "x78", 1, "n\nx", 8, None, "sh0002"),
            ("ORD_3", None, "x79", None, None, None, None, None),
        ],
        "order_id string, created_at string, item_id string, quantity int, delivery string, "
        "cust_id bigint, add_id bigint, shift_id string",
    )
    path = os.path.join(scratch, "order_lines.csv")
    assert export_csv(lines, path) == 3
    back = load_csv(spark, path, "order_lines", multi_line=True)
    assert back.where(F.col("load_error").isNotNull()).count() == 0
    back = back.drop("load_error")
    assert lines.exceptAll(back).count() == 0 and back.exceptAll(lines).count() == 0


def test_records_of_several_tables_with_faults(spark):
    # Made-up records for the test, some corrupted on purpose.
    texts = [
        ("customers", "\ufeffcust_id,cust_id,name\r", None),
        ("customers", ' 7 ,"Ann ""Bo""\nLee",Kim\r', None),
        ("customers", "8,Cy", "malformed line"),
        ("customers", "8,Cy,Day,x", "malformed line"),
        ("customers", '8,Cy,"Day', "malformed line"),
        ("customers", " \r", "blank line"),
        ("customers", "", "blank line"),
        ("customers", "eight,Cy,Day", "bad value in cust_id"),
        ("suppliers", "supplier_id,supplier_name,specialization", None),
        ("suppliers", 's1,"Hay, Oats",', None),
        ("shifts", "shift_id,day_of_week,start_time,end_time", None),
        ("shifts", "t1,Sunday,6:15:00,0:00:00", None),
        ("shifts", "t2,Sunday,six,0:00:00", "bad value in start_time"),
    ]
    rows, number = [], {}
    for table, text, _ in texts:
        number[table] = number.get(table, 0) + 1
        rows.append((table, number[table], text))
    loaded = load_records(spark.createDataFrame(rows, "table_name string, record_no int, record string"))
    got = loaded.collect()
    assert [r.load_error for r in got] == [e for (_, n, _), (_, _, e) in zip(rows, texts) if n > 1]
    assert tuple(got[0].customers) == (7, 'Ann "Bo"\nLee', "Kim") and got[0].suppliers is None
    clean = {r.table_name: r for r in got if r.load_error is None}
    assert tuple(clean["suppliers"].suppliers) == ("s1", "Hay, Oats", None)
    assert tuple(clean["shifts"].shifts) == ("t1", "Sunday", 22500, 0)
    counts = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in record_summary(loaded).collect()}
    assert counts == {"customers": (1, 6), "suppliers": (1, 0), "shifts": (1, 1)}


def test_values_that_only_nearly_fit_are_rejected(spark):
    # Made-up records for the test, most of them corrupted on purpose.
    days = {"2023-05-01": True, " 2023-05-01 ": True, "2023": False, "2023-05": False, "2023-05-01 junk": False, "2023-02-30": False}
    prices = {"3.4": True, "3.40": True, "3.4500": True, ".5": True, "-3": True, "3.456": False, "1e2": False, "3,4": False, "": True}
    numbers = {" 4 ": True, "+4": True, "4.0": False, "4x": False, "99999999999": False}
    rows = [("stock_moves", 2, f't1,i1,"{day}",PURCHASE_ORDER,1,s1', ok) for day, ok in days.items()]
    rows += [("ingredients", 2, f'i1,Flour,1000,g,"{price}"', ok) for price, ok in prices.items()]
    rows += [("stock_levels", 2, f"v1,i1,{number},1", ok) for number, ok in numbers.items()]
    records = spark.createDataFrame(rows, "table_name string, record_no int, record string, ok boolean")
    got = [r.load_error is None for r in load_records(records.drop("ok")).collect()]
    assert got == [ok for *_, ok in rows]


def test_customers_known_only_by_a_faulty_record_are_unknown(spark):
    # Made-up customer records, one corrupted on purpose.
    texts = ["cust_id,first,last", "5,Ann,Lee", "5,Ann,Lee", "x6,Bo,Kim", "7,Cy", " 8 ,Di,Ode"]
    records = spark.createDataFrame([("customers", i + 1, t) for i, t in enumerate(texts)], "table_name string, record_no int, record string")
    lines = spark.createDataFrame([("a", 5), ("b", 6), ("b", 6), ("c", 6), ("d", 7), ("e", 8), ("f", 1)], "order_id string, cust_id long")
    got = {tuple(r) for r in unknown_customers(lines, load_export(records, "customers")).collect()}
    assert got == {(6, 2, 3), (7, 1, 1), (1, 1, 1)}


def test_exported_orders_get_times_and_shifts(spark):
    # Made-up order records: line ends, quotes and blanks around numbers make no difference.
    texts = [
        "header",
        "o1,2024-05-01 15:59:59,a, 2 ,Y,7,,sh0009",
        '"o1","2024-05-01 15:59:59",a,2,Y,7,,sh0001\r',
        "o2,2024-05-01 16:00:00,a,1, n,7,3,sh0001",
        "o3,2024-02-30 16:00:00,a,1,N,7,3,sh0001",
        "o4,,a,1,N,7,3,sh0001",
        "o5,2024-05-01 16:00:00,a,one,N,7,3,sh0001",
    ]
    records = spark.createDataFrame([("order_lines", i + 1, t) for i, t in enumerate(texts)], "table_name string, record_no int, record string")
    got = lines_by_cutoff(load_export(records, "order_lines")).orderBy("order_id").collect()
    assert [(r.order_id, r.quantity, r.delivery, r.add_id, r.shift_id) for r in got] == [
        ("o1", 2, "Y", None, "sh0001"),
        ("o2", 1, " n", 3, "sh0002"),
    ]
    assert str(got[1].order_time) == "2024-05-01 16:00:00" and str(got[1].order_date) == "2024-05-01"
