"""Test inputs and slow but simple reference implementations for verifying results."""
