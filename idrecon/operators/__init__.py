"""The review reports as DataFrame functions over conformed tables, with reference SQL beside them."""
