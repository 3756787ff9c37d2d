-- Unicode white space at either end of a text.
SELECT '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' AS padding
