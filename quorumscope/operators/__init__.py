"""Generic DataFrame operators that are independent of the network's table schemas."""
