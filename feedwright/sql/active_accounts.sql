-- Accounts flagged Yes in any case, blanks not trimmed.
SELECT id, name, active FROM accounts WHERE lower(active) = 'yes'
