"""Whole texts are scored, and samples of very large tables aren't empty."""

from staywatch.llm import toxicity
from staywatch.llm.language_mixture import LanguageModel, identify_languages, learn_languages
from staywatch.llm.rows import in_sample


def test_a_very_small_share_still_chooses_rows(spark):
    chosen = spark.range(200_000_000).where(in_sample("id", 5e-8)).count()
    assert 1 <= chosen <= 30


def test_insults_in_long_runs_of_letters_count():
    # Made-up insults for the test.
    landmarks = toxicity.Landmarks([b"blorbage", b"grunk", b"zotface"])
    filler = "the weather was fine all day and we went for a walk by the sea ".replace(" ", "") * 20
    found = lambda text: landmarks.features([text])[0]
    for at in (0, 7, 100, len(filler)):
        for insult in (b"blorbage", b"grunk", b"zotface", b"blorxbage"):
            assert found(filler[:at] + insult.decode() + filler[at:]).max() >= toxicity.SIMILAR
    assert found("a" * 22 + "grunk")[1] >= toxicity.SIMILAR
    assert found(filler).max() == found("x" * 100_000).max() == found("").max() == 0


def test_number_signs_are_no_letters(spark):
    learnt = learn_languages(spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")], "text string, lang string"))
    texts = ["½ ² ①", "12 _ -", None, "", "the dog ½"]
    found = identify_languages(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), learnt).orderBy("id")
    assert [row["found"]["lang_pred"] for row in found.collect()] == ["und"] * 4 + ["en"]
    assert isinstance(learnt, LanguageModel)
