from curvewise.session import checkpoint_root, new_run_folder


def test_run_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
