"""Writers: dated result folders, named tables, history segments and change logs."""
