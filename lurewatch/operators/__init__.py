"""DataFrame transformations that are independent of storage paths and accept any table with the required columns."""
