from repopulse.functions.scoring import clean_count


def test_counts_collected_as_text(spark):
    cases = {"11,000": 11000, "1,234,567": 1234567, "950": 950, " 7 ": 7, "-1,200": -1200, None: 0, "": 0, "many": 0, "99999999999999999999": 0}
    found = spark.createDataFrame([(text,) for text in cases], "text string").select("text", clean_count("text")).collect()
    assert dict(map(tuple, found)) == cases
