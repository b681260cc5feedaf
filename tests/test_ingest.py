"""Header handling, rejects and the golden delivered file, loaded once and twice."""

import os


from regspark.operators import ingest, reports
from regspark.plans.load import load_registry
from regspark.plans.warehouse import Warehouse
from regspark.sources import read_delimited_files

# Invented registry lines for the tests, as the loader's input would hold them.
GOLDEN_LINES = [
    'id,name,region,address,date',
    '1,"Арена Север","г. Москва","ул. Ленина, 1",01.02.2011',
    '2,"Бассейн ""Волна""","Москва","пр. Мира, 5",15.03.2012',
    '3,"Манеж","г. Москва","ул. Новая, 7",09.09.2012',
    '4,"Каток","Московская область","г. Химки, ул. Кирова, 2",20.07.2013',
    '5,"Тир","Московская область","г. Клин, ул. Лесная, 3",21.07.2013',
    '6,"Стадион","Республика Татарстан","ул. Речная, 1",05.05.2014',
    '7,"Стадион","Республика Татарстан","ул. Речная, 1",05.05.2014',
    '8,"Корт","Республика Татарстан","ул. Речная, 2",06.05.2014',
    '9,"Трек","Республика Татарстан","ул. Речная, 3",07.05.2014',
    '10,"Дворец спорта","г. Санкт-Петербург","пр. Морской, 4",11.11.2015',
    '11,"Яхт-клуб","г. Санкт-Петербург","пр. Морской, 8",12.11.2015,,',
    '12,"Велодром","Тульская область","ул. Южная, 6",01.06.2016',
    '13,Зал,Москва,ул. Тихая 9,02.06.2016',
    '14,"Поле","Тульская область",,03.06.2016',
    '15,"Ринг","Омская область","ул. Степная, 1",',
]
GOLDEN = "\n".join(GOLDEN_LINES) + "\n"


def _lines(spark, rows):
    return spark.createDataFrame(
        [(f, n, bytearray(r)) for f, n, r in rows], "file_id long, line_no long, raw binary")


def test_header_is_first_nonempty_line_and_blank_lines_are_skipped(spark):
    rows = [
        (1, 1, b""), (1, 2, b"id,name,region,address,date"), (1, 3, b"1,n,r,a,d"), (1, 4, b""),
        (1, 5, b"id,name,region,address,date"), (1, 6, b"2,n,\x98,a,d"), (1, 7, b"3,n\x01,r,a,d"),
        (2, 1, b"header"), (3, 1, b""), (3, 2, b""),
    ]
    lines = _lines(spark, rows)
    data = {(r["file_id"], r["line_no"]): r["line"]
            for r in ingest.decode_data_lines(ingest.data_lines(lines)).collect()}
    assert sorted(data) == [(1, 3), (1, 5), (1, 6), (1, 7)]
    classified = {(r["file_id"], r["line_no"]): r["reason"]
                  for r in ingest.classify_registry_lines(lines).collect()}
    assert classified == {(1, 3): "ok", (1, 5): "ok", (1, 6): "bad_encoding", (1, 7): "ok"}
    headers = ingest.header_lines(lines)
    from regspark.operators.files import header_rows_in_data
    repeated = header_rows_in_data(lines, headers).collect()
    assert [(r["file_id"], r["line_no"], r["reason"]) for r in repeated] == [(1, 5, "ok")]


def test_header_found_beyond_the_leading_lines(spark):
    rows = [(7, n, b"") for n in range(1, 100)] + [(7, 100, b"h"), (7, 101, b"1,n,r,a,d")]
    parsed = ingest.parse_registry_lines(_lines(spark, rows)).collect()
    assert [(r["line_no"], r["region"]) for r in parsed] == [(101, "r")]


def test_every_data_line_is_accepted_or_rejected_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = spark.read.parquet(f"{folder}/registry_lines.parquet")
    classified = ingest.classify_registry_lines(lines)
    accepted = ingest.project_fields(classified).select("file_id", "line_no")
    rejected = ingest.reject_rows(classified).select("file_id", "line_no")
    data = ingest.data_lines(lines).select("file_id", "line_no")
    assert accepted.intersect(rejected).count() == 0
    assert accepted.unionByName(rejected).exceptAll(data).count() == 0
    assert data.count() == accepted.count() + rejected.count()


def _write_golden(folder):
    path = os.path.join(folder, "registry.csv")
    with open(path, "wb") as fh:
        fh.write(GOLDEN.replace("\n", "\r\n").encode("cp1251"))
    return path


def test_golden_file_loaded_once_and_twice(spark, scratch):
    lines = read_delimited_files(spark, _write_golden(scratch))
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    loaded = load_registry(lines.select("file_id", "line_no", "raw"), warehouse)
    assert loaded.count() == 13
    facts, dim = warehouse.facilities(), warehouse.regions()
    assert dim.count() == 6
    ids_before = {r["region"]: r["region_id"] for r in dim.collect()}
    assert reports.average_per_group(facts, dim).first()["average"] == 2.17
    top = [(r["rank"], r["region"], r["count"])
           for r in reports.top_k_groups(reports.count_by_group(facts, dim)).collect()]
    assert top == [(1, '"Республика Татарстан"', 4), (2, '"Москва"', 3),
                   (3, '"Московская область"', 2)]
    hist = {r["category"]: r["value"] for r in reports.merged_histogram(facts, dim).collect()}
    assert hist == {'"Москва и Московская область"': 5, '"Республика Татарстан"': 4,
                    '"Санкт-Петербург"': 2, '"Тульская область"': 1, "Москва": 1}
    listing = {r["line"] for r in reports.format_lines(facts, dim).collect()}
    assert '"Каток", "Московская область", "г. Химки, ул. Кирова, 2", 20.07.2013' in listing
    rejects = {r["reason"] for r in warehouse.read("rejects").collect()}
    assert rejects == {"empty_field", "wrong_field_count"}

    load_registry(lines.select("file_id", "line_no", "raw"), warehouse)
    facts, dim = warehouse.facilities(), warehouse.regions()
    assert facts.count() == 26
    assert {r["region"]: r["region_id"] for r in dim.collect()} == ids_before
    assert reports.average_per_group(facts, dim).first()["average"] == 4.33
    assert facts.select("object_id").distinct().count() == 26
    doubled = {r["category"]: r["value"] for r in reports.merged_histogram(facts, dim).collect()}
    assert doubled == {k: 2 * v for k, v in hist.items()}


def test_file_reader_numbers_lines_in_order(spark, scratch):
    path = _write_golden(scratch)
    lines = read_delimited_files(spark, [path]).orderBy("line_no").collect()
    expected = [s.encode("cp1251") for s in GOLDEN.split("\n") if s]
    assert [bytes(r["raw"]) for r in lines] == expected
    assert [r["line_no"] for r in lines] == list(range(1, len(expected) + 1))


def test_file_reader_keeps_empty_lines_and_bytes(spark, scratch):
    # Made-up delivered file: a blank first line, CR-only and CRLF ends, an unmapped byte.
    lines = [b"", b"id,name,region,address,date", b"1,n,\xe3. \xcc,a,d", b"", b"2,n\x98,r,a,d"]
    path = os.path.join(scratch, "mixed.csv")
    with open(path, "wb") as fh:
        fh.write(lines[0] + b"\r\n" + lines[1] + b"\r" + lines[2] + b"\n" + lines[3] + b"\r\n" + lines[4])
    read = read_delimited_files(spark, path).orderBy("line_no").collect()
    assert [bytes(r["raw"]) for r in read] == lines
    assert [r["line_no"] for r in read] == [1, 2, 3, 4, 5]
    parsed = ingest.classify_registry_lines(read_delimited_files(spark, path).select(
        "file_id", "line_no", "raw")).collect()
    assert sorted((r["line_no"], r["reason"]) for r in parsed) == [(3, "ok"), (5, "bad_encoding")]
