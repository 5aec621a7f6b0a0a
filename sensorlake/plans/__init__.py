"""Named jobs over a folder of landed tables, and reference SQL for their tests."""
