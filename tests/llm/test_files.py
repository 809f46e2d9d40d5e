import pytest

from panelkit.llm import files


def test_create_file_is_atomic_and_idempotent(spark, tmp_path):
    output_dir = files.resolve_empty_folder(spark, f"{tmp_path}/100% odd")
    with pytest.raises(OSError, match="lost"), files.create_file(
        output_dir, "shard"
    ) as stream:
        stream.write(b"half")
        raise OSError("the executor was lost")
    assert not (tmp_path / "100% odd/shard").exists()

    for _ in range(2):
        with files.create_file(output_dir, "shard") as stream:
            stream.write(b"whole")
    assert files.open_file(f"{output_dir}/shard").read() == b"whole"
    assert (tmp_path / "100% odd/shard").exists()
