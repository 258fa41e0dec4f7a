SELECT * EXCLUDE (fault_no) FROM definition_violations WHERE fault_no = 1
