from dialframe.cli import main

raise SystemExit(main())
