from lodgewise.operators import page_metrics
from lodgewise.operators.html_tables import html_table_rows, parse_table_rows


def test_cells_headers_nesting_and_text():
    html = (
        "<TABLE class='wikitable  sortable'><tr><th> Country </th><th>Score</th></tr>"
        "<tr><th>1</th><td> <a href='#'>Ita</a>ly&nbsp;\n<td>6.5<td>x</tr>"
        "<tr><td>Inner<table><tr><td>deep</td></tr></table></td></tr></table>"
    )
    rows = parse_table_rows(html)
    outer = [r for r in rows if r[0] == 0]
    inner = [r for r in rows if r[0] == 1]
    assert outer[0][2] == ["wikitable", "sortable"]
    assert outer[0][3] == ["Country", "Score", "1"]
    assert outer[1][4] == ["Italy", "6.5", "x"]
    # The inner table's row is also a row of the outer table.
    assert [r[4] for r in outer[2:]] == [["Innerdeep", "deep"], ["deep"]]
    assert inner == [(1, 0, [], [], ["deep"])]


def test_tableless_page_gives_nothing():
    assert parse_table_rows("<p>no tables</p>") == []


def _rows(spark, pages):
    df = spark.createDataFrame(pages, "page_id long, html string")
    return html_table_rows(df)


def test_exact_header_rules(spark):
    first = ("<table><tr><th>Country</th><th>Rent Index</th></tr>"
             "<tr><td>Italy</td><td>n/a</td></tr><tr><td>italy</td><td>9</td></tr>"
             "<tr><td>Spain</td><td>7.5</td></tr></table>")
    second = ("<table><tr><th>Country</th><th>Rent Index</th></tr>"
              "<tr><td>France</td><td>8</td></tr></table>")
    rows = _rows(spark, [(1, first + second)])
    got = {(r.country_key, r.metric): r.value for r in page_metrics.extract_cost_metrics(rows).collect()}
    # Italy's first row wins even without a value; France lives only in the second table.
    assert got == {("spain", "rent_index"): 7.5}


def test_repeated_metric_header_takes_rightmost_parsable(spark):
    html = ("<table><tr><th>Country</th><th>Rent Index</th><th>Rent Index</th><th>Rent Index</th></tr>"
            "<tr><td>Peru</td><td>1</td><td>2</td><td>n/a</td></tr></table>")
    got = page_metrics.extract_cost_metrics(_rows(spark, [(1, html)])).collect()
    assert [(r.metric, r.value) for r in got] == [("rent_index", 2.0)]


def test_fuzzy_headers_fall_through_tables(spark):
    t1 = ("<table class='wikitable'><tr><th>Country or region</th><th>Score</th><th>GDP per capita</th></tr>"
          "<tr><td>Italy</td><td>n/a</td><td>1.1</td></tr></table>")
    t2 = ("<table class='wikitable'><tr><th>Nation</th><th>Ladder score</th></tr>"
          "<tr><td>Italy</td><td>6.4</td></tr></table>")
    t3 = ("<table class='wikitable'><tr><th>Country</th><th>Score</th><th>GDP</th></tr>"
          "<tr><td>Italy</td><td>7.0</td><td>1.9</td></tr>"
          "<tr><td>Chile</td><td>5.0</td></tr></table>")
    got = page_metrics.extract_wellbeing_metrics(_rows(spark, [(1, t1 + t2 + t3)])).collect()
    assert [(r.country_key, r.happiness_score, r.gdp_per_capita) for r in got] == [("italy", 6.4, 1.1)]


def test_non_wikitable_ignored(spark):
    html = ("<table class='other'><tr><th>Country</th><th>Score</th></tr>"
            "<tr><td>Italy</td><td>6</td></tr></table>")
    assert page_metrics.extract_wellbeing_metrics(_rows(spark, [(1, html)])).count() == 0
