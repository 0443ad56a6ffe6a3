"""CSV feeds: Latin-1 text survives, columns bind by header name, missing counts are NULL."""

import pytest

from demostar.sources.feeds import land_csv_extract, scan_csv_feed, unparsable_counts
from demostar.specs import AGE, POPULATION


def test_latin1_and_header_binding(spark, tmp_path):
    # A small made-up extract in the statistics office layout, columns reordered.
    text = ("DatoN,Sexo,Tempo,CodTempo,Espazo,CodEspazo,DatoT\n"
            "10,Homes,2020,2020,Oímbra,32053,10\n"
            ",Mulleres,2020,2020,Riós,32071,\n"
            "NaN,Total,2020,2020,Xuño,32085,..\n")
    path = tmp_path / "feed.csv"
    path.write_bytes(text.encode("latin-1"))
    df = scan_csv_feed(spark, str(path), POPULATION, extract_id=7, extracted_at="2020-03-01 10:00:00")
    got = sorted((r.espazo, r.sexo, r.codespazo, r.daton, r.extract_id) for r in df.collect())
    assert got == [("Oímbra", "Homes", 32053, 10.0, 7), ("Riós", "Mulleres", 32071, None, 7),
                   ("Xuño", "Total", 32085, None, 7)]
    assert unparsable_counts(spark, str(path)) == 0


def test_category_header_and_bad_counts(spark, tmp_path):
    text = ("Sexo,CodTempo,Tempo,CodEspazo,Espazo,Grupos de idade,DatoN,DatoT\n"
            "Total,2020,2020,1,A,85 e máis anos,abc,abc\n")
    path = tmp_path / "age.csv"
    path.write_bytes(text.encode("latin-1"))
    df = scan_csv_feed(spark, str(path), AGE)
    assert [r.grupos_de_idade for r in df.collect()] == ["85 e máis anos"]
    assert unparsable_counts(spark, str(path)) == 1
    with pytest.raises(ValueError, match="1 counts"):
        land_csv_extract(spark, str(path), str(tmp_path / "landing"), AGE, 1, "2020-03-01 10:00:00")
    assert not (tmp_path / "landing").exists()
