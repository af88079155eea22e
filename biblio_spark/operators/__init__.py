"""DataFrame -> DataFrame operators over dump lines and the tables derived from them."""
