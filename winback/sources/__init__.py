"""Where tables come from and go to: schemas, folders, CSV, the warehouse and stored tables."""
