SELECT file_id, outcome, reply_id, lisp, policy_label, security_label FROM file_policies
