
from wardlink import rules
from wardlink.functions import names as N


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_strip_title(spark):
    df = one_col(spark, ["ThànhPhốBắcKạn", "TP. Huế", "PhườngPhườngĐúc", "BaĐình", None, "Phường  Đúc ", "xã An "])
    assert values(df, N.strip_title("s")) == ["BắcKạn", "Huế", "PhườngĐúc", "BaĐình", None, "Đúc", "An"]


def test_canonical_title(spark):
    df = one_col(spark, ["Thịxã", "TP.Huế", "ĐảoCồnCỏ", "BaĐình", "thànhphố", "THỊ TRẤN", None])
    assert values(df, N.canonical_title("s")) == ["ThịXã", "Thành Phố", "Huyện", "BaĐình", "ThànhPhố", "ThịTrấn", None]


def test_titles_worked_out_by_hand(spark):
    # Label, what is left of it, its title.
    known = [
        ("Quận5", "5", "Quận"), ("Q.BìnhThạnh", "BìnhThạnh", "Quận"), ("Huyệnđảo Phú Quý", "đảo Phú Quý", "Huyện"), ("Thị trấn Hòa Bình", "Hòa Bình", "ThịTrấn"),
        ("TT.NhàBè", "NhàBè", "ThịTrấn"), ("T.NhàBè", "NhàBè", "Tỉnh"), ("TX. Sơn Tây", "Sơn Tây", "ThịXã"), ("Thànhphố", "", "ThànhPhố"), ("P.04", "04", "Phường"),
        ("H.CủChi", "CủChi", "Huyện"), ("X.IaDom", "IaDom", "Xã"), ("Xãtắc", "tắc", "Xã"), ("Tỉnh lỵ", "lỵ", "Tỉnh"), ("TrungtâmhuấnluyệnA", "A", "TTHL"), ("Phố Xã", "Phố Xã", "Phố Xã"), ("", "", ""),
    ]
    df = one_col(spark, [label for label, _, _ in known])
    assert values(df, N.strip_title("s")) == [name for _, name, _ in known]
    assert values(df, N.canonical_title("s")) == [title for _, _, title in known]


def test_ascii_key(spark):
    df = one_col(spark, ["Đắk Lắk", "Bà Rịa-Vũng Tàu", "Ea H'leo", "Phường", "Hòa Bình", None])
    assert values(df, N.ascii_key("s")) == ["daklak", "baria-vungtau", "eah'leo", "phuong", "hoabinh", None]


def test_ascii_key_nfc_and_nfd_agree(spark):
    import unicodedata

    words = ["Thành phố Hồ Chí Minh", "Quận Thủ Đức", "Xã Ẳng Nưa", "Phường Nguyễn Thái Bình"]
    both = words + [unicodedata.normalize("NFD", w) for w in words]
    out = values(one_col(spark, both), N.ascii_key("s"))
    assert out[:4] == out[4:]


def test_qualifier_number_spaces(spark):
    df = one_col(spark, ["CaoLãnh(Thànhphố)", "007", "00", "10", "01A", "Tân  Phú", "０１"])
    assert values(df, N.strip_qualifier("s"))[0] == "CaoLãnh"
    assert values(df, N.canonical_number("s"))[1:5] == ["7", "0", "10", "01A"]
    # Only ASCII digits lose their zeros.
    assert values(df, N.canonical_number("s"))[6] == "０１"
    assert values(df, N.remove_spaces("s"))[5] == "TânPhú"


def test_recode_and_substrings(spark):
    df = one_col(spark, ["QuiNhơn", "QuiNhơnĐông", "Xã La Dom", "Thị trấn Phước Cát 1"])
    assert values(df, N.recode_values("s", rules.DISTRICT_NAME_FIXES))[:2] == ["QuyNhơn", "QuiNhơnĐông"]
    fixed = values(df, N.replace_substrings("s", rules.WARD_LABEL_FIXES))
    assert fixed[2:] == ["Xã Ia Dom", "Thị trấn Phước Cát 1 1"]


def test_english_label_key(spark):
    df = one_col(spark, ["District 1", "Ward 01", "Quang Trung", "Binh Tan District", None])
    assert values(df, N.english_label_key("s", ("District", "Quan")))[::2] == ["1", "gtrung", None]
    assert values(df, N.english_label_key("s", ("District", "Quan")))[3] == "binhtanquan"
    assert values(df, N.english_label_key("s", ("Ward", "Phuong")))[1] == "01"


def test_no_python_evaluation_in_name_plan(spark):
    df = one_col(spark, ["Phường 04"]).select(
        N.ascii_key(N.canonical_number(N.strip_title(N.remove_spaces("s")))).alias("k"), N.canonical_title("s")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ascii_key_folds_every_vietnamese_letter(spark):
    import unicodedata

    bases = "aăâeêioôơuưy"
    tones = ["", "̀", "́", "̉", "̃", "̣"]
    letters = [unicodedata.normalize("NFC", b + t) for b in bases for t in tones] + ["đ"]
    letters += [x.upper() for x in letters]
    words = letters + [unicodedata.normalize("NFD", x) for x in letters]
    got = values(one_col(spark, words), N.ascii_key("s"))
    expected = []
    for w in words:
        plain = "".join(c for c in unicodedata.normalize("NFD", w.replace("đ", "d").replace("Đ", "D")) if not unicodedata.combining(c))
        expected.append(plain.lower())
    assert got == expected and all(len(k) == 1 and k.isascii() for k in got)
