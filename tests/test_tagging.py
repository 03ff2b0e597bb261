"""The lexicon tagger: segmentation, lookups, particle split, phrases and agreement."""


def test_words_are_cut_into_known_pieces():
    from pagemill.functions.words import WordCutter
    entries = [("운동", "운동", "Noun"), ("기구", "기구", "Noun"), ("는", "는", "Josa"), ("만", "만", "Josa"), ("먹었다", "먹다", "Verb"),
               ("가지만", "가다", "Verb"), ("가", "가", "Josa")]
    cut = WordCutter(entries, ("Noun", "ProperNoun"), "Josa", "Verb", "다", particles=("보다",)).cut
    assert cut("운동기구는") == [("운동", "Noun"), ("기구", "Noun"), ("는", "Josa")]
    assert cut("체육관보다") == [("체육관", "Noun"), ("보다", "Josa")]
    assert cut("먹지만") == [("먹다", "Verb")]  # a known verb with another verb's ending
    assert cut("달리지만") == [("달리다", "Verb")]  # an unknown verb
    assert cut("체육관") == [("체육관", "Noun")] and cut("는") == [("는", "Noun")]
    assert "".join(text for text, _ in cut("운동체육관" * 2000)) == "운동체육관" * 2000
