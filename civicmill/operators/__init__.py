"""Generic DataFrame operators. All are independent of the request and lot schemas and tolerate key skew."""
