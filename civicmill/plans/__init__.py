"""DataFrame transformations that define the tables and analyses. None of them publishes output."""
