"""Round trips through the CSV readers and the byte-order-mark writer."""

import csv
import io

from pyspark.sql import types as T
from cropcast.plans.trades import production_from_file

SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("value", T.DoubleType())])
# Made-up station names; 똠 lies outside the basic Korean set and is the
# character that a wrong Korean charset corrupts.
ROWS = [("해남똠", 1.5), ("대관령", -2.0), ("춘천", None)]


def test_cross_tab_keeps_odd_texts_and_finds_the_encoding(spark, scratch):
    # made-up names with every character that a CSV file has to quote
    names, crops = [" 강원, 도 ", '전"남', "제\n주", "\t계", ""], ["봄:배추", ' "무"\n']
    text = io.StringIO()
    lines = csv.writer(text, lineterminator="\n")
    lines.writerow(["시도별", 2023, "", 2024])
    lines.writerow(["시도별", *(crop + ":생산량 (톤)" for crop in (*crops, crops[0]))])
    lines.writerows([name, "1,000", "", f" {number} "] for number, name in enumerate(names))
    for encoding in ("cp949", "utf-8", "utf-8-sig"):
        with open(f"{scratch}/{encoding}.csv", "wb") as file:
            file.write(text.getvalue().encode(encoding))
        got = production_from_file(spark, f"{scratch}/{encoding}.csv").collect()
        assert sorted(map(tuple, got)) == sorted(row for number, name in enumerate(names) for row in (
            (name, 2023, crops[0], 1000.0), (name, 2023, crops[1], 0.0), (name, 2024, crops[0], float(number))))
