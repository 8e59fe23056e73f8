from reelbook.llm.__main__ import main
from reelbook.llm.dataset import tokenizer_file
from reelbook.sources.dataset import table_path


def test_encode_command_reads_clean_command_output(spark, awkward_corpus, tmp_path):
    cleaned_path = str(tmp_path / "cleaned")
    encoded_path = str(tmp_path / "encoded")
    main(["clean", table_path(awkward_corpus, "documents"), cleaned_path], spark)
    main(
        [
            "encode",
            cleaned_path,
            encoded_path,
            "--vocabulary",
            tokenizer_file("byte_bpe_50k.json"),
        ],
        spark,
    )

    assert (
        spark.read.parquet(encoded_path).filter("size(ids) >= 50").count()
        == spark.read.parquet(cleaned_path).count()
        > 0
    )
