"""Writers: report files, upserted tables, published tables and commit logs."""
